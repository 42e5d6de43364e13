"""Ranked-choice election processing on Spark: ingestion, validation, counting and reporting."""

import sys

from pyspark import cloudpickle

from tallyhouse.session import build_session
from tallyhouse.sources.imports import import_tables
from tallyhouse.sources.tables import ElectionData

__all__ = ["ElectionData", "build_session", "import_tables"]

# Pickle the few functions that run in Python workers by value, so executors don't need this
# package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
