"""Monitoring of incoming ballots, whether or not they will be accepted.

Each job is an aggregation in update mode, whose changed rows are upserted into an incremental table.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.functions.values import exprs
from tallyhouse.sources.running import (
    HOURLY_TURNOUT,
    LOAD_PROGRESS,
    REPEAT_VOTER_ALERTS,
    IncrementalTable,
)
from tallyhouse.sources.store import Store
from tallyhouse.streaming.arrivals import feed, deduplicate_ballots
from tallyhouse.streaming.sinks import read_current_rows, start_writer, update_rows


def start_hourly_turnout(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count total, blank and delayed (over 24 hours) ballots per election and hour cast."""
    midnight = "CAST(date(cast_timestamp) AS timestamp_ntz)"
    ballots = incoming.selectExpr(
        "id",
        "election_id",
        f"timestampadd(HOUR, extract(HOUR FROM cast_timestamp), {midnight}) AS hour_start",
        "coalesce(array_size(marks), 0) = 0 AS is_blank",
        "sent_at > cast_timestamp + INTERVAL 24 HOURS AS is_delayed",
    )
    turnout = (
        deduplicate_ballots(ballots)
        .groupBy(*HOURLY_TURNOUT.keys)
        .agg(
            *exprs(
                "count(*) AS n_ballots",
                "count_if(is_blank) AS n_blank",
                "count_if(is_delayed) AS n_delayed",
            )
        )
    )
    return _upsert(store, HOURLY_TURNOUT, turnout, every)


def start_repeat_voter_alerts(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Emit an alert in the batch that contains a voter's second ballot for an election."""
    ballots = incoming.where("election_id IS NOT NULL AND voter_id IS NOT NULL").select(
        "id", "election_id", "voter_id", "cast_timestamp"
    )
    alerts = (
        deduplicate_ballots(ballots)
        .groupBy(*REPEAT_VOTER_ALERTS.keys)
        .agg(
            *exprs(
                "count(*) AS n_ballots",
                "min(id) AS lowest_ballot_id",
                "min(cast_timestamp) AS first_cast",
                "max(cast_timestamp) AS last_cast",
            )
        )
        .where("n_ballots > 1")
    )
    return _upsert(store, REPEAT_VOTER_ALERTS, alerts, every)


def start_load_progress(
    store: Store, incoming: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Reconcile each load's distinct ballot count with its declared count."""
    ballots = incoming.where("load_id IS NOT NULL")
    deliveries = ballots.selectExpr(
        "load_id", "num_votes", "sent_at", "true AS is_delivery"
    )
    distinct_ballots = deduplicate_ballots(ballots.select("id", "load_id")).drop("id")
    status_sql = """CASE
        WHEN (declared > 0) IS NOT TRUE THEN 'undeclared'
        WHEN received < declared THEN 'short'
        WHEN received = declared THEN 'complete'
        ELSE 'over'
    END"""
    progress = (
        deliveries.unionByName(distinct_ballots, allowMissingColumns=True)
        .groupBy(*LOAD_PROGRESS.keys)
        .agg(
            *exprs(
                "max(num_votes) AS declared",
                "count_if(is_delivery IS NULL) AS received",
                "count_if(is_delivery) AS deliveries",
                "max(sent_at) AS last_sent_at",
            )
        )
        .withColumn("status", F.expr(status_sql))
    )
    return _upsert(store, LOAD_PROGRESS, progress, every)


def _upsert(
    store: Store, table: IncrementalTable, changes: DataFrame, every: str | None
) -> StreamingQuery:
    return start_writer(
        store, table.name, changes, partial(update_rows, table), every, "update"
    )


def stream_hourly_turnout(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update each election's hourly turnout incrementally, and return its latest state.

    One row per election and hour cast, with counts of blank ballots and of those sent more than a
    day after being cast. Duplicates are counted once.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_hourly_turnout, ["incoming_ballot"], inbox, every)
    return read_current_rows(HOURLY_TURNOUT, store)


def stream_repeat_voter_alerts(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Alert on voters who send several ballots for one election, and return the alerts.

    One row per election and voter, updated with each additional ballot. Duplicates of the same
    ballot don't trigger an alert.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_repeat_voter_alerts, ["incoming_ballot"], inbox, every)
    return read_current_rows(REPEAT_VOTER_ALERTS, store)


def stream_load_progress(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    inbox: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Track each load against its declared ballot count, and return its latest state.

    `received` counts distinct ballots, while `deliveries` includes duplicates. `status` is 'short',
    'complete', 'over' or 'undeclared'.
    """
    store = Store.for_job(spark, source, target)
    feed(store, start_load_progress, ["incoming_ballot"], inbox, every)
    return read_current_rows(LOAD_PROGRESS, store)
