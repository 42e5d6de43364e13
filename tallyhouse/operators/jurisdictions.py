"""Convert between the combined jurisdiction table and separate county, city and state tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.frames import union_all
from tallyhouse.sources.schemas import JURISDICTION_TYPES
from tallyhouse.sources.tables import ElectionData


def jurisdictions_of_type(data: ElectionData, kind: str) -> DataFrame:
    """Return jurisdictions of one type, with columns such as `city_name` and `city_description`."""
    df = data.jurisdiction.where(F.col("jurisdiction_type") == kind).drop(
        "jurisdiction_type"
    )
    return df.withColumnsRenamed(_column_rename_map("jurisdiction", kind))


def merge_jurisdictions(
    data: ElectionData, dfs_by_type: Mapping[str, DataFrame]
) -> ElectionData:
    """Union the per-type tables into `jurisdiction` and remap the foreign keys in `office`.

    Source ids may collide, so they are interleaved: county n becomes 3n, city n becomes 3n + 1, and
    state n becomes 3n + 2.
    """

    def remap_id(column: str, kind: str) -> Column:
        return F.expr(
            f"{len(JURISDICTION_TYPES)}L * {column} + {JURISDICTION_TYPES.index(kind)}"
        )

    jurisdiction = union_all(
        df.withColumnsRenamed(_column_rename_map(kind, "jurisdiction")).withColumns(
            {"id": remap_id("id", kind), "jurisdiction_type": F.lit(kind)}
        )
        for kind, df in dfs_by_type.items()
    )
    foreign_keys = {
        f"{kind}_id": remap_id(f"{kind}_id", kind) for kind in JURISDICTION_TYPES
    }
    return data.replace(
        jurisdiction=jurisdiction, office=data.office.withColumns(foreign_keys)
    )


def _column_rename_map(old_prefix: str, new_prefix: str) -> dict[str, str]:
    return {
        f"{old_prefix}_{column}": f"{new_prefix}_{column}"
        for column in ("name", "description")
    }
