"""Fault injection that crashes a job after its files are written but before they are committed."""

from contextlib import contextmanager
from itertools import count
from unittest.mock import patch

import pytest

from tallyhouse.sources.files import Location


@contextmanager
def crash_at_commit(number):
    """Inject a failure in place of commit `number` (1-based) and assert that the block raises."""
    original_publish = Location.publish_text
    commit_counter = count(1)

    def publish_or_crash(location, text):
        if next(commit_counter) == number:
            raise OSError("made-up power cut")
        original_publish(location, text)

    with patch.object(Location, "publish_text", publish_or_crash):
        with pytest.raises(Exception, match="made-up power cut"):
            yield
