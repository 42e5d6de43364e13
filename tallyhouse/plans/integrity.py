"""Integrity checks that flag paper ballots for review, and sampling for manual audits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import papers as paper
from tallyhouse.functions.values import exprs
from tallyhouse.operators.ballot_shuffle import BallotShuffle, estimate_task_count
from tallyhouse.operators.contests import (
    all_contests,
    all_elections,
    closed_contests,
    with_contest_id,
)
from tallyhouse.operators.draws import ticket
from tallyhouse.operators.frames import (
    repartition_rows,
    materialize_lookup,
    materialize,
)
from tallyhouse.operators.marks import (
    all_marks,
    ballots_by_election,
    counted_marks,
    count_first_choices,
    get_ballot_headers,
)
from tallyhouse.operators.papers import build_papers
from tallyhouse.operators.runs import find_consecutive_runs
from tallyhouse.session import shuffle_partitions
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import Source


def ballot_form_errors(spark: SparkSession, source: Source) -> DataFrame:
    """Count mismarked papers per contest and precinct by error type. A paper can have several.

    `counted_repeatedly` counts papers that produce more than one ranking and are therefore
    overweighted in the tally. Papers with no ballot header are grouped under a null precinct.
    """
    data = open_tables(spark, source)
    return (
        build_papers(
            counted_marks(data, all_contests(data)).where("ballot_id IS NOT NULL")
        )
        .join(get_ballot_headers(data), "ballot_id", "left")
        .groupBy("oie_id", "precinctinfo")
        .agg(
            *exprs(
                "count(*) AS n_papers",
                f"count_if(NOT {paper.HAS_FIRST_RANK}) AS no_first_rank",
                f"count_if({paper.HAS_DUPLICATE_RANK}) AS repeated_rank",
                f"count_if({paper.HAS_SKIPPED_RANK}) AS skipped_rank",
                f"count_if({paper.HAS_DUPLICATE_CANDIDACY}) AS repeated_candidacy",
                f"count_if({paper.HAS_MULTIPLE_RANKINGS}) AS counted_repeatedly",
            )
        )
    )


def repeat_voters(spark: SparkSession, source: Source) -> DataFrame:
    """Find voters with multiple recorded ballots in one election, along with their earliest ballot.

    Ingestion doesn't prevent this. A ballot belongs to each election in which it has a mark.
    `n_precincts` helps distinguish a duplicate scan from votes cast in two places.
    """
    sort_key_expr = "struct(cast_timestamp IS NULL, cast_timestamp, ballot_id)"
    return (
        ballots_by_election(open_tables(spark, source))
        .where("voter_id IS NOT NULL")
        .groupBy("election_id", "voter_id")
        .agg(
            *exprs(
                "count(*) AS n_ballots",
                "count(DISTINCT precinctinfo) AS n_precincts",
                f"min({sort_key_expr}).ballot_id AS first_ballot_id",
            )
        )
        .where("n_ballots > 1")
    )


def ballots_outside_voting_dates(spark: SparkSession, source: Source) -> DataFrame:
    """Find ballots cast neither on polling day nor during early voting.

    Returns one row per ballot and election in which it has a mark. `reason` is 'no_time',
    'no_poll_date', 'too_late', 'between' (after early voting) or 'too_early'.
    """
    data = open_tables(spark, source)
    valid_date_expr = (
        "cast_day = poll_date OR cast_day BETWEEN earlyvotingbegin AND earlyvotingend"
    )
    reason_expr = """CASE
        WHEN cast_day IS NULL THEN 'no_time'
        WHEN poll_date IS NULL THEN 'no_poll_date'
        WHEN cast_day > poll_date THEN 'too_late'
        WHEN cast_day > earlyvotingend THEN 'between'
        ELSE 'too_early'
    END"""
    return (
        ballots_by_election(data)
        .selectExpr("*", "date(cast_timestamp) AS cast_day")
        .join(all_elections(data), "election_id")
        .where(f"({valid_date_expr}) IS NOT TRUE")
        .selectExpr("ballot_id", "election_id", "cast_day", f"{reason_expr} AS reason")
    )


def identical_ballot_runs(
    spark: SparkSession, source: Source, min_ballots: int = 5
) -> DataFrame:
    """Find runs of identically marked ballots in a precinct, which suggest duplicate scans.

    Ballots are ordered by id, and a blank ballot ends a run. They are compared by the count and a
    128-bit hash of their distinct marks, which avoids collecting a ballot's marks into one row.
    The marks are shuffled once, and the task count scales with table size to bound task size.
    """
    data = open_tables(spark, source)
    hash_exprs = ", ".join(
        f"bit_xor(xxhash64({seed}, coie_id, preference_num))" for seed in (1, 2)
    )
    marks = (
        BallotShuffle.of(data.ballot_pref).thin(all_marks(data)).drop("copies").dropna()
    )
    fingerprints = (
        repartition_rows(
            marks, estimate_task_count(data.ballot_pref, data.ballot), "ballot_id"
        )
        .distinct()
        .groupBy("ballot_id")
        .agg(F.expr(f"struct(int(count(*)) AS n_marks, {hash_exprs}) AS pattern"))
    )
    ballots = (
        get_ballot_headers(data)
        .where("precinctinfo IS NOT NULL")
        .join(fingerprints, "ballot_id", "left")
    )
    n_partitions = estimate_task_count(data.ballot)
    runs = find_consecutive_runs(
        ballots, "precinctinfo", "ballot_id", "pattern", min_ballots, n_partitions
    )
    return runs.where("pattern IS NOT NULL").selectExpr(
        "precinctinfo",
        "first AS first_ballot_id",
        "last AS last_ballot_id",
        "length AS n_ballots",
        "pattern.n_marks",
    )


def precinct_outliers(
    spark: SparkSession, source: Source, min_marks: int = 30
) -> DataFrame:
    """Score how far each precinct's first-choice distribution deviates from its contest's.

    The score is chi-square per degree of freedom. A candidacy with no marks in the precinct
    contributes only its expected count, so these are summed in one term without zero-count rows.
    """
    data = open_tables(spark, source)
    precinct_counts = with_contest_id(
        data, count_first_choices(data, precinctinfo="precinctinfo")
    )
    observed_counts = materialize(
        precinct_counts.withColumnRenamed("n_marks", "observed")
    )
    candidacy_totals = (
        observed_counts.groupBy("oie_id", "coie_id")
        .agg(F.expr("sum(observed) AS overall"))
        .selectExpr(
            "coie_id",
            "overall",
            "sum(overall) OVER (PARTITION BY oie_id) AS total",
            "count(*) OVER (PARTITION BY oie_id) - 1 AS freedom",
        )
        .where("freedom > 0")
    )
    expected_expr = "(n_marks * (c.overall / total))"
    observed_term = f"aggregate(cells, 0D, (s, c) -> s + pow(c.observed - {expected_expr}, 2) / {expected_expr})"
    zero_count_term = (
        "n_marks * (aggregate(cells, total, (rest, c) -> rest - c.overall) / total)"
    )
    return (
        observed_counts.join(materialize_lookup(candidacy_totals), "coie_id")
        .groupBy("oie_id", "precinctinfo", "total", "freedom")
        .agg(
            *exprs(
                "sum(observed) AS n_marks",
                "collect_list(struct(observed, overall)) AS cells",
            )
        )
        .where(f"n_marks >= {min_marks:d}")
        .selectExpr("*", f"({observed_term} + {zero_count_term}) / freedom AS score")
        .selectExpr(
            "oie_id", "precinctinfo", "n_marks", "if(score < 1e-9, 0D, score) AS score"
        )
    )


def audit_sample(
    spark: SparkSession, source: Source, seed: int = 42, size: int = 50
) -> DataFrame:
    """Sample `size` ballots per closed contest in a way that any observer can reproduce.

    A ballot's ticket is the SHA-256 of 'seed:contest:ballot', and the lowest tickets are selected.
    No task sorts a whole contest: Spark's window group limit keeps only the top `size` per task
    before the shuffle. Samples too large for that optimization first take the top `size` from each
    hash bucket, using as many buckets as there are shuffle partitions.
    """

    def select_lowest_tickets(df: DataFrame, partition_by: str) -> DataFrame:
        draw_no = F.expr(
            f"row_number() OVER (PARTITION BY {partition_by} ORDER BY ticket)"
        )
        return df.withColumn("draw_no", draw_no).where(f"draw_no <= {size:d}")

    data = open_tables(spark, source)
    tickets = (
        counted_marks(data, closed_contests(data))
        .select("ballot_id", "oie_id")
        .distinct()
        .join(get_ballot_headers(data), "ballot_id")
        .selectExpr("*", f"{ticket(seed)} AS ticket")
    )
    if size > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        tickets = select_lowest_tickets(
            tickets, f"oie_id, pmod(hash(ticket), {shuffle_partitions(spark)})"
        )
    sampled_ballots = select_lowest_tickets(tickets, "oie_id")
    return sampled_ballots.select(
        "oie_id", "draw_no", "ballot_id", "precinctinfo", "ticket"
    )
