"""Aggregations over a stream of marks, which may arrive long after the rest of their ballot."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.operators.contests import (
    all_contests,
    get_contest_candidacies,
    with_contest_id,
)
from tallyhouse.operators.frames import materialize
from tallyhouse.operators.intake import build_id_range_filter
from tallyhouse.operators.marks import (
    all_marks,
    get_ballot_headers,
    marks_in_rank_range,
    marks_with_contest,
)
from tallyhouse.operators.papers import (
    build_countable_papers,
    build_papers,
    build_profile,
)
from tallyhouse.operators.rankings import aggregate_rankings
from tallyhouse.plans.tally import PROFILED_TABLES
from tallyhouse.sources.running import LIVE_RANKING_PROFILE, PRECINCT_FIRST_CHOICES
from tallyhouse.sources.store import Store
from tallyhouse.streaming.arrivals import feed
from tallyhouse.streaming.sinks import read_current_rows, start_writer, update_rows

_SEEN_MARKS = "streamed_mark"
_GROUPED_MARKS_SCHEMA = "ballot_id bigint, coie_id array<bigint>, copies array<bigint>"


def start_ranking_profile(
    store: Store, marks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Update the weighted rankings incrementally, so the count can start as soon as voting closes.

    A new mark retracts its paper's previous rankings and adds the updated ones. Earlier marks are
    stored in a table, from which each batch reads the marks of the papers it affects.
    """
    data = store.tables()
    candidacies = get_contest_candidacies(data, all_contests(data))
    coverage_key = f"{LIVE_RANKING_PROFILE.name}_covers"
    coverage = {
        coverage_key: store.progress.get(coverage_key) or store.stamp(*PROFILED_TABLES)
    }

    def write_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, int]
    ) -> None:
        store.compact(_SEEN_MARKS, lambda df: df.orderBy("ballot_id"))
        in_range_marks = marks_in_rank_range(all_marks(data.replace(ballot_pref=batch)))
        new_marks = materialize(
            marks_with_contest(in_range_marks, candidacies)
            .groupBy("ballot_id", "oie_id", "preference_num", "coie_id")
            .agg(F.expr("count(*) AS copies"))
        )
        seen_marks = new_marks.where("false")
        if store.paths(_SEEN_MARKS):
            seen_marks = build_id_range_filter(new_marks, "ballot_id")(
                store.read(_SEEN_MARKS)
            )
        changes = aggregate_rankings(
            materialize(_compute_profile_delta(seen_marks, new_marks))
        )
        update_rows(
            LIVE_RANKING_PROFILE,
            store,
            changes,
            coverage | progress,
            **{_SEEN_MARKS: new_marks},
        )

    return start_writer(store, LIVE_RANKING_PROFILE.name, marks, write_batch, every)


def _compute_profile_delta(seen_marks: DataFrame, new_marks: DataFrame) -> DataFrame:
    """Return the papers' profile including the new marks, minus their previous profile."""
    retractions = build_papers(seen_marks).withColumn("papers", F.expr("-1L"))
    papers = build_countable_papers(seen_marks.unionByName(new_marks)).unionByName(
        retractions
    )
    return build_profile(papers).where("papers <> 0")


def start_precinct_first_choices(
    store: Store, ballots: DataFrame, marks: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count first choices by precinct. A mark counts once both it and its header have arrived."""
    data = store.tables().replace(ballot=ballots, ballot_pref=marks)
    matched = (
        all_marks(data)
        .where("preference_num = 1 AND ballot_id IS NOT NULL")
        .select("ballot_id", "coie_id")
        .mapInArrow(_group_marks_by_ballot, _GROUPED_MARKS_SCHEMA)
        .join(get_ballot_headers(data).select("ballot_id", "precinctinfo"), "ballot_id")
    )

    def write_batch(
        store: Store, batch: DataFrame, progress: Mapping[str, int]
    ) -> None:
        counts = materialize(
            batch.selectExpr("precinctinfo", "inline(arrays_zip(coie_id, copies))")
            .groupBy("precinctinfo", "coie_id")
            .agg(F.expr("sum(copies) AS first_choices"))
        )
        update_rows(
            PRECINCT_FIRST_CHOICES, store, with_contest_id(data, counts), progress
        )

    return start_writer(store, PRECINCT_FIRST_CHOICES.name, matched, write_batch, every)


def _group_marks_by_ballot(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pre-aggregate each ballot's distinct marks into one row per Arrow batch.

    This limits join state, which grows per row, and skew, as a ballot id's rows all go to one task.
    """
    for batch in batches:
        yield from (
            pa.table(batch)
            .group_by(["ballot_id", "coie_id"], use_threads=False)
            .aggregate([([], "count_all")])
            .group_by("ballot_id", use_threads=False)
            .aggregate([("coie_id", "list"), ("count_all", "list")])
            .rename_columns(["ballot_id", "coie_id", "copies"])
            .to_batches()
        )


def stream_ranking_profile(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update the weighted rankings as individual marks arrive, and return their latest state.

    The rows are those of `ranking_profile`, without places. `tabulate_from_profile` counts them.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_ranking_profile, ["ballot_pref"], inbox, every)
    return read_current_rows(LIVE_RANKING_PROFILE, store)


def stream_precinct_first_choices(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count first choices by precinct using a stream-stream join of headers and marks.

    Either may arrive first. Returns one row per precinct and candidacy; marks whose header never
    arrives are not counted.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_precinct_first_choices, ["ballot", "ballot_pref"], inbox, every)
    return read_current_rows(PRECINCT_FIRST_CHOICES, store)
