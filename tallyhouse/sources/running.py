"""Tables that streaming jobs update incrementally."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

from tallyhouse.functions.values import exprs


@dataclass(frozen=True)
class IncrementalTable:
    """A table stored as a series of deltas. `keys` and `values` map column names to types.

    Each batch writes only the changed keys, tagged with its `version`. Rows hold the new values, or
    increments if `additive` is set, so the write cost is independent of the table size.
    """

    name: str
    keys: Mapping[str, str]
    values: Mapping[str, str]
    additive: bool = False

    @property
    def ddl(self) -> str:
        return ", ".join(
            f"{name} {dtype}" for name, dtype in {**self.keys, **self.values}.items()
        )

    def merge(self, deltas: DataFrame) -> DataFrame:
        """Merge deltas into the current rows. Additive tables drop keys whose sums are all 0."""
        grouped = deltas.groupBy(*self.keys)
        if self.additive:
            sums = grouped.agg(*exprs(*(f"sum({v}) AS {v}" for v in self.values)))
            return sums.where(" OR ".join(f"{v} <> 0" for v in self.values))
        return grouped.agg(
            *exprs(*(f"max_by({v}, version) AS {v}" for v in self.values))
        )


HOURLY_TURNOUT = IncrementalTable(
    "hourly_turnout",
    keys={"election_id": "bigint", "hour_start": "timestamp_ntz"},
    values={"n_ballots": "bigint", "n_blank": "bigint", "n_delayed": "bigint"},
)

REPEAT_VOTER_ALERTS = IncrementalTable(
    "repeat_voter_alert",
    keys={"election_id": "bigint", "voter_id": "bigint"},
    values={
        "n_ballots": "bigint",
        "lowest_ballot_id": "bigint",
        "first_cast": "timestamp_ntz",
        "last_cast": "timestamp_ntz",
    },
)

LOAD_PROGRESS = IncrementalTable(
    "load_progress",
    keys={"load_id": "bigint"},
    values={
        "declared": "int",
        "received": "bigint",
        "deliveries": "bigint",
        "last_sent_at": "timestamp_ntz",
        "status": "string",
    },
)

LIVE_RANKING_PROFILE = IncrementalTable(
    "live_ranking_profile",
    keys={"oie_id": "bigint", "ranking": "string", "in_total": "boolean"},
    values={"weight": "bigint"},
    additive=True,
)

PRECINCT_FIRST_CHOICES = IncrementalTable(
    "precinct_first_choices",
    keys={"precinctinfo": "string", "oie_id": "bigint", "coie_id": "bigint"},
    values={"first_choices": "bigint"},
    additive=True,
)

NIGHT_INTAKE = IncrementalTable(
    "night_intake",
    keys={"election_id": "bigint"},
    values={"n_recorded": "bigint", "n_too_late": "bigint"},
    additive=True,
)

INCREMENTAL_TABLES = {
    table.name: table
    for table in (
        HOURLY_TURNOUT,
        REPEAT_VOTER_ALERTS,
        LOAD_PROGRESS,
        LIVE_RANKING_PROFILE,
        PRECINCT_FIRST_CHOICES,
        NIGHT_INTAKE,
    )
}
