"""Import published cast vote records so that an observer can recount them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.contests import get_slates
from tallyhouse.operators.frames import broadcast_if_small, materialize
from tallyhouse.operators.marks import get_ballot_headers
from tallyhouse.operators.numbering import (
    number_sorted_rows,
    sort_into_range_partitions,
)
from tallyhouse.sources.exports import RANK_COLUMNS, read_external_records
from tallyhouse.sources.store import Store

RECORD_QUARANTINE = "cast_vote_record_quarantine"


def import_cast_vote_records(
    spark: SparkSession, source: str, target: str | None = None, *, records: str
) -> DataFrame:
    """Overwrite the target's ballots and marks from the CSVs under `records`, and return the marks.

    `source` provides the setup tables. The files must use the `export_cast_vote_records` format; a
    missing column raises `SchemaError`. Mark ids start at 1, ordered by ballot, rank and candidacy.

    An entire record is quarantined in `cast_vote_record_quarantine` if it is malformed
    ('unreadable') or references a candidacy outside its contest ('off_slate'). All three tables
    are written in a single commit.
    """
    store = Store.for_job(spark, source, target)
    raw_records = read_external_records(spark, records)
    validated_records = materialize(
        _parse_and_validate_records(
            raw_records, materialize(get_slates(store.tables()))
        )
    )
    accepted_records = validated_records.where("reason IS NULL").selectExpr(
        "ballot AS id", "precinctinfo", "marks"
    )
    ballots = (
        accepted_records.groupBy("id")
        .agg(F.min("precinctinfo").alias("precinctinfo"))
        .selectExpr("*", "NULL AS voter_id", "NULL AS cast_timestamp")
    )
    marks = accepted_records.selectExpr("id AS ballot_id", "inline(marks)")
    marks, last_id = number_sorted_rows(
        sort_into_range_partitions(marks, marks.columns), "id"
    )
    rejected_records = validated_records.where("reason IS NOT NULL").select(
        *raw_records.columns, "reason"
    )
    committed_data = store.commit(
        replace={
            "ballot": ballots,
            "ballot_pref": marks,
            RECORD_QUARANTINE: rejected_records,
        },
        progress={"last_mark_id": last_id},
    )
    return committed_data.ballot_pref.join(
        get_ballot_headers(committed_data), "ballot_id"
    ).selectExpr(
        "id AS mark_id",
        "ballot_id",
        "precinctinfo",
        "preference_num",
        "candidate_oie_id",
    )


def _parse_and_validate_records(
    raw_records: DataFrame, contest_slates: DataFrame
) -> DataFrame:
    """Parse each record's numeric `ballot` and `marks`, and add a rejection `reason` if invalid."""
    rank_exprs = [
        f"""transform(
            coalesce(split(nullif({column}, ''), '[|]'), array()),
            id -> struct({rank} AS preference_num, try_cast(id AS bigint) AS candidate_oie_id))"""
        for rank, column in RANK_COLUMNS.items()
    ]
    reason_expr = """CASE
        WHEN broken_record IS NOT NULL OR ballot IS NULL OR contest IS NULL
            OR exists(marks, m -> m.candidate_oie_id IS NULL) THEN 'unreadable'
        WHEN exists(marks, m -> array_contains(candidacies, m.candidate_oie_id) IS NOT TRUE)
            THEN 'off_slate'
    END"""
    slate_lookup = broadcast_if_small(
        contest_slates.toDF("contest", "candidacies"), "size(candidacies)"
    )
    return (
        raw_records.selectExpr(
            "*",
            "try_cast(ballot_id AS bigint) AS ballot",
            "try_cast(oie_id AS bigint) AS contest",
            f"concat({', '.join(rank_exprs)}) AS marks",
        )
        .join(slate_lookup, "contest", "left")
        .selectExpr("*", f"{reason_expr} AS reason")
        .drop("candidacies")
    )
