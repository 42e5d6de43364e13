"""Deduplication state for a stream's accepted ballots, retained while their election is open."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.sources.store import Store
from tallyhouse.sources.tables import ElectionData


@dataclass(frozen=True)
class BallotDedupIndex:
    """A table of (election_id, id) used to detect duplicate ballots, however late they arrive.

    It is written in the same commit as the ballots' output. Once an election has closed, all its
    ballots are rejected anyway, so their ids are evicted. A watermark can't express that condition.
    """

    table: str

    def release(self, store: Store, closed_elections: DataFrame) -> ElectionData:
        """Evict the ballot ids of `closed_elections`, and delete the files that held them.

        Returns the store's tables with every election that was ever evicted marked as closed.
        If one were reopened, duplicates of its ballots would be indistinguishable from new ones.
        """
        progress_key = f"{self.table}_released"
        already_evicted = store.progress.get(progress_key, [])
        evicted = sorted(
            {
                *already_evicted,
                *closed_elections.agg(F.collect_set("election_id")).first()[0],
            }
        )
        if evicted != already_evicted and store.paths(self.table):
            retained = store.read(self.table).where(~F.col("election_id").isin(evicted))
            store.commit(
                replace={self.table: retained.orderBy("id")},
                progress={progress_key: evicted},
            )
        elif evicted != already_evicted:
            store.commit(progress={progress_key: evicted})
        store.compact(self.table, lambda df: df.orderBy("id"))
        store.free(tables=[self.table])
        data = store.tables()
        is_closed = F.col("id").isin(evicted) | F.col("ballotingclosed")
        return data.replace(
            election=data.election.withColumn("ballotingclosed", is_closed)
        )

    def drop_copies(
        self,
        data: ElectionData,
        batch: DataFrame,
        id_range_filter: Callable[[DataFrame], DataFrame],
    ) -> DataFrame:
        """Drop the batch's ballots that are already in the index.

        `id_range_filter` is the result of `build_id_range_filter` for this batch.
        """
        if self.table not in data:
            return batch
        return batch.join(
            id_range_filter(data[self.table].select("id")), "id", "left_anti"
        )

    def remember(self, ballots: DataFrame) -> dict[str, DataFrame]:
        """Return the index rows to append in the same commit as these ballots."""
        return {self.table: ballots.select("election_id", "id")}
