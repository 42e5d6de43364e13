"""Publishing: reports on the stored rounds, views for SQL users, and file exports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.papers import HAS_FIRST_RANK, IS_STRICT_RANKING
from tallyhouse.functions.values import exprs, to_published_share, parse_round_number
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    closed_contests,
    filter_by_election,
)
from tallyhouse.operators.frames import union_all
from tallyhouse.operators.jurisdictions import jurisdictions_of_type
from tallyhouse.operators.marks import counted_marks, get_ballot_headers
from tallyhouse.operators.numbering import number_rows
from tallyhouse.operators.papers import build_papers
from tallyhouse.operators.report import REPORTED_ROUNDS, roster_with_results
from tallyhouse.operators.results import get_latest_results
from tallyhouse.operators.tally import live_tally
from tallyhouse.session import run_concurrently, new_temp_path
from tallyhouse.sources import exports
from tallyhouse.sources.schemas import JURISDICTION_TYPES, RECORDED_TABLES
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import ElectionData, Source

LIVE_VS_STORED_VOTES_SQL = """
    SELECT report.election_id, coie_id, office_name, locality, candidate_name,
           initialroundvotes, numvotes, numvotes - initialroundvotes AS vote_change
    FROM vresultspivot AS report JOIN veffectiveballot USING (coie_id)
"""


def results_report(
    spark: SparkSession,
    source: Source,
    n_rounds: int = REPORTED_ROUNDS,
    election_id: int | None = None,
) -> DataFrame:
    """Return each candidacy with its office, locality and first `n_rounds` stored rounds.

    This is the published report. Shares are truncated to 3 decimal places, and rounds that the
    candidacy wasn't in are null. An office with several localities has a row for each. `row_no` is
    the display order: by election, office, locality and candidate. `election_id` filters the report
    to one election.
    """
    data = open_tables(spark, source)
    sort_keys = ("election_id", "office_id", "locality", "candidate_id", "coie_id")
    report = roster_with_results(
        data, filter_by_election(all_contests(data), election_id), n_rounds
    )
    return number_rows(
        report, [F.asc_nulls_last(column) for column in sort_keys], "row_no"
    )


def all_rounds_report(spark: SparkSession, source: Source) -> DataFrame:
    """Return all stored rounds, with each candidacy's vote gain and place.

    One row per candidacy and round, deduplicated to the latest stored row. Round labels that aren't
    plain numbers are excluded. `gain` is null if the immediately preceding round is missing.
    """
    data = open_tables(spark, source)
    candidates = data.candidate.selectExpr("id AS candidate_id", "candidate_name")
    previous_votes = """max(votes) OVER (
        PARTITION BY oie_id, coie_id ORDER BY round_no RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING)"""
    place = "rank() OVER (PARTITION BY oie_id, round_no ORDER BY votes DESC NULLS LAST)"
    return (
        get_latest_results(data)
        .selectExpr("*", f"{parse_round_number('voting_round')} AS round_no")
        .join(all_candidacies(data), "coie_id")
        .where("round_no IS NOT NULL AND oie_id IS NOT NULL")
        .join(candidates, "candidate_id", "left")
        .repartition("oie_id")
        .selectExpr(
            "oie_id",
            "coie_id",
            "candidate_name",
            "round_no",
            "votes",
            f"{to_published_share('share')} AS pct",
            f"votes - {previous_votes} AS gain",
            f"if(votes IS NULL, NULL, {place}) AS place",
            "round_no = max(round_no) OVER (PARTITION BY oie_id) AS is_last_round",
        )
    )


def read_table(spark: SparkSession, source: Source, *, table: str) -> DataFrame:
    """Read the current rows of any table, including job outputs such as quarantine tables.

    Safe to use on the target of a running stream.
    """
    return open_tables(spark, source)[table]


def register_views(data: ElectionData) -> None:
    """Register the tables and derived queries as temporary SQL views.

    `veffectiveballot` is the live tally and `vresultspivot` the report. `county`, `city` and
    `state` are the jurisdictions of each type. No rows are read until a view is queried.
    """
    for table in RECORDED_TABLES:
        if table.name in data:
            data[table.name].createOrReplaceTempView(table.name)
    for jurisdiction_type in JURISDICTION_TYPES:
        jurisdictions_of_type(data, jurisdiction_type).createOrReplaceTempView(
            jurisdiction_type
        )
    tally = live_tally(data, all_contests(data), may_sample=False)
    tally.createOrReplaceTempView("veffectiveballot")
    roster_with_results(data, all_contests(data)).createOrReplaceTempView(
        "vresultspivot"
    )


def query_sql_views(
    spark: SparkSession, source: Source, sql: str = LIVE_VS_STORED_VOTES_SQL
) -> DataFrame:
    """Run SQL over the tables and views. The default query compares live and first-round votes.

    `veffectiveballot` is the live tally, `vresultspivot` is the report, and `county`, `city` and
    `state` are the jurisdictions. The views stay registered in the session.
    """
    register_views(open_tables(spark, source))
    return spark.sql(sql)


def export_tables_json(
    spark: SparkSession,
    source: Source,
    target: str | None = None,
    tables: Sequence[str] = ("jurisdiction", "ballot"),
) -> DataFrame:
    """Export each table as JSON Lines for web clients, and return the exported values.

    Keys are in camelCase, and null fields are included. The result has one row per record and key,
    read back from the output directory `<target>/<table>`, which must not already exist.
    """
    data = open_tables(spark, source)
    target = target or new_temp_path(spark, "json")

    def export_table(name: str) -> DataFrame:
        exports.write_json_records(data[name], f"{target}/{name}")
        values = exports.read_json_values(spark, f"{target}/{name}")
        return values.selectExpr(f"'{name}' AS table_name", "*")

    return union_all(run_concurrently(spark, export_table, tables))


def export_cast_vote_records(
    spark: SparkSession, source: Source, target: str | None = None
) -> DataFrame:
    """Export closed elections' papers as CSV for independent recounts, and return the records.

    Candidacies that share a rank are delimited by '|'. The files contain no voter ids or cast
    timestamps.
    """
    data = open_tables(spark, source)
    target = target or new_temp_path(spark, "cast-vote-records")
    contests = closed_contests(data)
    rank_exprs = [f"""if(
            is_plain,
            string(get(marks, {rank - 1}).coie_id),
            nullif(array_join(filter(marks, m -> m.preference_num = {rank}).coie_id, '|'), '')
        ) AS {column}""" for rank, column in exports.RANK_COLUMNS.items()]
    records = (
        build_papers(counted_marks(data, contests).where("ballot_id IS NOT NULL"))
        .selectExpr("*", f"{IS_STRICT_RANKING} AS is_plain")
        .join(get_ballot_headers(data), "ballot_id", "left")
        .join(contests, "oie_id")
        .selectExpr("election_id", "oie_id", "ballot_id", "precinctinfo", *rank_exprs)
    )
    exports.write_cast_vote_records(records, target)
    return exports.read_cast_vote_records(spark, target)


def secrecy_risks(
    spark: SparkSession, source: Source, min_papers: int = 10
) -> DataFrame:
    """Find ballot secrecy risks in the cast vote records before they are published.

    Voter participation by precinct is usually public. Returns one row per closed contest and
    precinct where that is enough to infer or guess a vote. `reason` is 'unanimous' if all papers
    have the same sole first choice, and otherwise 'too_few' for fewer than `min_papers` papers.
    """
    data = open_tables(spark, source)
    has_single_first_choice = (
        f"{HAS_FIRST_RANK} AND NOT get(marks, 1).preference_num <=> 1"
    )
    reason = f"""CASE
        WHEN count(first) = count(*) AND min(first) = max(first) THEN 'unanimous'
        WHEN count(*) < {min_papers:d} THEN 'too_few'
    END"""
    return (
        build_papers(counted_marks(data, closed_contests(data)))
        .join(get_ballot_headers(data).where("precinctinfo IS NOT NULL"), "ballot_id")
        .selectExpr(
            "*", f"if({has_single_first_choice}, marks[0].coie_id, NULL) AS first"
        )
        .groupBy("oie_id", "precinctinfo")
        .agg(*exprs("count(*) AS n_papers", f"{reason} AS reason"))
        .where("reason IS NOT NULL")
    )
