"""Risk-limiting audits and margin-of-victory bounds for closed contests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions import rules
from tallyhouse.functions.papers import count_rankings
from tallyhouse.functions.values import exprs
from tallyhouse.operators.assertions import build_winner_assertions
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.contests import (
    get_contest_candidacies,
    closed_contests,
    get_slates,
)
from tallyhouse.operators.draws import binomial_cdf_column, sample_papers
from tallyhouse.operators.frames import broadcast_if_small, materialize
from tallyhouse.operators.marks import (
    counted_marks,
    get_ballot_headers,
    marks_in_rank_range,
    marks_with_contest,
)
from tallyhouse.operators.papers import (
    build_countable_papers,
    build_profile,
    split_loose_marks,
)
from tallyhouse.operators.runoff import (
    FINAL_TALLY,
    LEADER,
    explode_rounds,
    build_contest_profile,
    compute_runoff,
)
from tallyhouse.operators.standings import Standings, rank_candidacies
from tallyhouse.operators.upsets import search_elimination_orders
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import ElectionData, SchemaError, Source

# Standard error inflation factor for comparison audits. With it, a single misread ballot increases
# the sample size instead of immediately forcing a full hand count.
ERROR_INFLATION = 1.03905

_READING_COLUMNS = ("ballot_id", "preference_num", "candidate_oie_id")


def risk_limiting_audit(
    spark: SparkSession, source: Source, risk_limit: float = 0.05, max_work: int = 0
) -> DataFrame:
    """Plan a ballot comparison audit of each decided contest, with one row per assertion.

    If all of a contest's assertions hold for the paper ballots, the reported winner is correct
    regardless of the true elimination order. Each asserts that `stronger`, with only `out`
    eliminated, beats `weaker` with only `standing` remaining. These columns hold '|'-separated
    candidacy ids, or 'half' for half of the total. One misread ranking reduces an assertion's
    `margin` by at most 2.

    `sample_size` is the number of papers to sample, weighted by their number of rankings, so that
    a wrong outcome passes with probability below `risk_limit` if they all match their records (the
    Kaplan-Markov test). Rankings without a ballot row cannot be verified and are assumed wrong.
    `full_hand_count` is true when no sample is sufficient; a win that depends on a tie gets a
    single row with no assertion.

    By default all elimination orders are searched, which can take exponential time with dozens of
    close candidacies. Set `max_work` (e.g. 16777216) to limit each step. The assertions remain
    valid, but `is_exact` is false where another set might have a larger minimum margin.
    """
    if not 0 < risk_limit < 1:
        raise ValueError("risk_limit must lie between 0 and 1.")
    data = open_tables(spark, source)
    papers = build_countable_papers(counted_marks(data, closed_contests(data))).join(
        get_ballot_headers(data).selectExpr("ballot_id", "true AS is_recorded"),
        "ballot_id",
        "left",
    )
    profile = materialize(build_profile(papers, "is_recorded"))
    claims = materialize_claims(profile)
    counts = compute_runoff(claims).selectExpr("*", f"{FINAL_TALLY} AS tally")
    ranked_candidacies = rank_candidacies(
        counts.where(f"{rules.STATUS} = 'decided'"), get_slates(data)
    )
    standings = Standings(claims, ranked_candidacies)
    search = search_elimination_orders(standings, needs_half=True, max_work=max_work)
    diluted_margin = "(margin - 2 * n_untraceable) / n_rankings"
    sample_size = (
        f"ceil(ln({risk_limit:e}) / log1p(-{diluted_margin} / {2 * ERROR_INFLATION}D))"
    )
    return (
        ranked_candidacies.join(_count_population(profile), "oie_id")
        .join(search.margins.select("oie_id", "is_exact"), "oie_id")
        .join(build_winner_assertions(standings, search), "oie_id", "left")
        .selectExpr(
            "oie_id",
            "field[0] AS winner_coie_id",
            "assertion_no",
            "if(size(stronger) = 0, 'half', array_join(stronger, '|')) AS stronger",
            "if(size(weaker) = 0, 'half', array_join(weaker, '|')) AS weaker",
            "array_join(sort_array(out), '|') AS out",
            "array_join(sort_array(standing), '|') AS standing",
            "margin",
            "is_exact",
            "n_papers",
            "n_untraceable",
            f"least(n_papers, if({diluted_margin} > 0, {sample_size}, NULL)) AS own_sample_size",
        )
        .selectExpr(
            "*", "max(own_sample_size) OVER (PARTITION BY oie_id) AS sample_size"
        )
        .selectExpr("*", "sample_size = n_papers AS full_hand_count")
    )


def _count_population(profile: DataFrame) -> DataFrame:
    """Count each contest's papers available for sampling, rankings and untraceable rankings."""
    paper_counts = profile.groupBy("oie_id").agg(
        F.expr("sum(if(is_recorded, papers, 0)) AS n_papers")
    )
    return (
        split_loose_marks(profile)
        .selectExpr("*", f"papers * {count_rankings('true')} AS n")
        .groupBy("oie_id")
        .agg(
            *exprs(
                "sum(n) AS n_rankings", "sum(if(is_recorded, 0, n)) AS n_untraceable"
            )
        )
        .join(paper_counts, "oie_id")
    )


def evaluate_audit(
    spark: SparkSession,
    source: Source,
    *,
    readings: str,
    plan: str | None = None,
    risk_limit: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Compare the sampled papers with their hand readings and return each contest's verdict.

    `readings` is the path to a Parquet table (ballot_id, preference_num, candidate_oie_id) covering
    at least the papers from `papers_to_check`. `plan` is the path to a saved `risk_limiting_audit`
    result, which is recomputed if omitted. Returns one row per contest in the plan; see
    `compare_with_readings`.
    """
    data = open_tables(spark, source)
    assertions = _load_or_build_plan(spark, data, plan, risk_limit)
    return compare_with_readings(
        data, assertions, spark.read.parquet(readings), risk_limit, seed
    )


def papers_to_check(
    spark: SparkSession,
    source: Source,
    plan: str | None = None,
    risk_limit: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """List the papers sampled for manual review, with the precinct to retrieve each from.

    Selects each contest's papers with the lowest ticket numbers, as in `audit_sample`, but uses the
    plan's sample size. A paper with `has_header` false cannot be retrieved and counts as a
    discrepancy.
    """
    data = open_tables(spark, source)
    sample = _draw_audit_sample(
        data,
        _summarize_plan_by_contest(_load_or_build_plan(spark, data, plan, risk_limit)),
        seed,
    )
    precincts = get_ballot_headers(data).selectExpr(
        "ballot_id", "precinctinfo", "true AS has_header"
    )
    precincts = precincts.join(broadcast_if_small(sample), "ballot_id", "left_semi")
    return sample.join(precincts, "ballot_id", "left").selectExpr(
        "oie_id", "ballot_id", "precinctinfo", "has_header IS NOT NULL AS has_header"
    )


def compare_with_readings(
    data: ElectionData,
    plan: DataFrame,
    readings: DataFrame,
    risk_limit: float = 0.05,
    seed: int = 42,
) -> DataFrame:
    """Return each planned contest's `n_papers`, minimum `margin`, `sample_size` and audit results.

    Of the `n_checked` sampled papers, `n_different` have no header or have counted marks that
    differ from their readings in rank, candidacy or number of duplicates. If the outcome were
    wrong, at least `margin` / 2 of all papers would differ. `risk` is the probability, in that
    case, of finding at most the observed number of discrepancies, or null if there is no margin.
    `verdict` is 'hand_count' if the plan samples every paper, otherwise 'confirmed' if the risk is
    within the limit and 'unconfirmed' if not.
    """
    if missing := [
        column for column in _READING_COLUMNS if column not in readings.columns
    ]:
        raise SchemaError(f"The hand readings lack the columns {', '.join(missing)}.")
    contests = _summarize_plan_by_contest(plan)
    sample = _draw_audit_sample(data, contests, seed)
    candidacies = get_contest_candidacies(data, contests)
    sample_lookup = broadcast_if_small(sample)

    def get_sampled_marks(marks: DataFrame, sign: int) -> DataFrame:
        marks = marks.select(*_READING_COLUMNS).withColumnRenamed(
            "candidate_oie_id", "coie_id"
        )
        marks = marks_with_contest(marks_in_rank_range(marks), candidacies)
        return marks.join(sample_lookup, sample.columns, "left_semi").withColumn(
            "sign", F.lit(sign)
        )

    mismatched_marks = (
        get_sampled_marks(data.ballot_pref, 1)
        .union(get_sampled_marks(readings, -1))
        .groupBy("oie_id", "ballot_id", "preference_num", "coie_id")
        .agg(F.expr("sum(sign) AS surplus"))
        .where("surplus <> 0")
    )
    recorded_ids = (
        get_ballot_headers(data)
        .select("ballot_id")
        .join(sample_lookup, "ballot_id", "left_semi")
    )
    untraceable = sample.join(recorded_ids, "ballot_id", "left_anti")
    discrepancies = (
        mismatched_marks.select(sample.columns).unionByName(untraceable).distinct()
    )
    min_error_rate = F.expr(
        "if(margin IS NULL, NULL, least(try_divide(margin, 2 * n_papers), 1D))"
    )
    verdict = f"""CASE
        WHEN sample_size = n_papers THEN 'hand_count'
        WHEN risk <= {risk_limit!r}D THEN 'confirmed'
        ELSE 'unconfirmed'
    END"""
    return (
        contests.join(
            sample.groupBy("oie_id").count().toDF("oie_id", "n_checked"),
            "oie_id",
            "left",
        )
        .join(
            discrepancies.groupBy("oie_id").count().toDF("oie_id", "n_different"),
            "oie_id",
            "left",
        )
        .fillna(0, ["n_checked", "n_different"])
        .withColumn(
            "risk", binomial_cdf_column("n_different", "n_checked", min_error_rate)
        )
        .withColumn("verdict", F.expr(verdict))
    )


def _load_or_build_plan(
    spark: SparkSession, data: ElectionData, plan_path: str | None, risk_limit: float
) -> DataFrame:
    return (
        spark.read.parquet(plan_path)
        if plan_path
        else risk_limiting_audit(spark, data, risk_limit)
    )


def _summarize_plan_by_contest(plan: DataFrame) -> DataFrame:
    aggregations = exprs(
        "max(n_papers) AS n_papers",
        "min(margin) AS margin",
        "max(sample_size) AS sample_size",
    )
    return materialize(plan.groupBy("oie_id").agg(*aggregations))


def _draw_audit_sample(data: ElectionData, contests: DataFrame, seed: int) -> DataFrame:
    marks = counted_marks(data, contests).where("ballot_id IS NOT NULL")
    return materialize(
        sample_papers(marks.select("oie_id", "ballot_id").distinct(), contests, seed)
    )


def fewest_changes_to_flip(
    spark: SparkSession, source: Source, max_work: int = 0
) -> DataFrame:
    """Bound the number of ballot changes needed for a rival to finish ahead of each leader.

    `at_least` is a lower bound over all elimination orders. `at_most` is an upper bound: moving
    that many ballots from the leader to rivals puts it last in round `decisive_round` or earlier.
    Both are null if there is no rival. A malformed ballot counts once per ranking.

    `is_exact` indicates that `at_least` comes from the lowest-cost elimination order. It can be
    false only if the search was limited by `max_work`, as in `risk_limiting_audit`.
    """
    data = open_tables(spark, source)
    claims = materialize_claims(build_contest_profile(data, closed_contests(data)))
    # Removing a majority adds rounds, so continue the runoff past its official stopping point.
    extended_counts = compute_runoff(claims, majority="false")
    stop_position = (
        f"array_position(transform(rounds, tally -> {rules.HALF_OF_TOTAL}), true)"
    )
    official_counts = extended_counts.withColumn(
        "rounds",
        F.expr(
            f"if({stop_position} > 0, slice(rounds, 1, int({stop_position})), rounds)"
        ),
    )
    outcomes = official_counts.selectExpr("*", f"{FINAL_TALLY} AS tally").selectExpr(
        "oie_id",
        f"{LEADER}.coie_id AS leader_coie_id",
        f"{rules.STATUS} AS status",
        "total",
    )
    ranked_candidacies = rank_candidacies(official_counts, get_slates(data)).where(
        "size(field) > 1"
    )
    margins = search_elimination_orders(
        Standings(claims, ranked_candidacies), needs_half=False, max_work=max_work
    ).margins
    lower_bounds = margins.selectExpr(
        "oie_id", "greatest(1, (margin + 1) DIV 2) AS at_least", "is_exact"
    )
    upper_bounds = _changes_to_come_last(
        extended_counts.join(outcomes.drop("total"), "oie_id")
    )
    return outcomes.join(lower_bounds.join(upper_bounds, "oie_id"), "oie_id", "left")


def _changes_to_come_last(counts: DataFrame) -> DataFrame:
    """Find the round needing the fewest vote changes to put the leader last and below half.

    Votes move only to candidacies continuing in that round, so earlier eliminations are unchanged
    unless the leader itself is eliminated sooner.
    """
    bottom_n_votes = (
        "aggregate(slice(rivals, 1, n), 0L, (total, votes) -> total + votes)"
    )
    last_place_cost = f"""array_max(transform(
        sequence(1, greatest(size(rivals), 1)), n -> (n * (own + 2) - {bottom_n_votes}) DIV (n + 1)))"""
    below_half_cost = "if(round_no > 0, (2 * own - total + 2) DIV 2, 0)"
    return (
        explode_rounds(counts)
        .where("array_contains(tally.coie_id, leader_coie_id)")
        .selectExpr(
            "*",
            "filter(tally, t -> t.coie_id = leader_coie_id)[0].votes AS own",
            "sort_array(filter(tally, t -> t.coie_id <> leader_coie_id).votes) AS rivals",
        )
        .selectExpr(
            "*", f"greatest(1, {last_place_cost}, {below_half_cost}) AS at_most"
        )
        .groupBy("oie_id")
        .agg(F.expr("min(struct(at_most, round_no AS decisive_round)) AS cheapest"))
        .select("oie_id", "cheapest.*")
    )
