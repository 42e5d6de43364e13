"""Models of candidate strength, precinct blocs, second choices, form errors and late votes.

Each model aggregates marks into counts before fitting. The predictive models hold out some ballots
or contests from training, and return actual and predicted values for that holdout set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.functions.papers import IS_VALID
from tallyhouse.functions.values import exprs
from tallyhouse.operators.claims import materialize_claims
from tallyhouse.operators.clusters import cluster_points
from tallyhouse.operators.contests import (
    all_candidacies,
    all_contests,
    all_elections,
    get_contest_candidacies,
    closed_contests,
    with_contest_id,
)
from tallyhouse.operators.frames import materialize_lookup, materialize
from tallyhouse.operators.marks import (
    counted_marks,
    count_first_choices,
    get_ballot_headers,
)
from tallyhouse.operators.papers import build_papers, build_profile
from tallyhouse.operators.strengths import fit_plackett_luce
from tallyhouse.sources.store import open_tables
from tallyhouse.sources.tables import Source

# Smoothing pseudocounts: observations needed for a group's own data to weigh as much as the prior.
_PRIOR_FAULTS = 5
_PRIOR_SECOND_CHOICES = 30
_PRIOR_LATE_MARKS = 20

# Weight of a first-choice vote in a candidacy's second-choice prior.
_FIRST_CHOICE_WEIGHT = 0.3


def candidate_strengths(spark: SparkSession, source: Source) -> DataFrame:
    """Fit a Plackett-Luce model to the valid papers and return strengths normalized per contest.

    Unlike first-choice share, strength credits a candidacy that is often ranked second or third.
    """
    data = open_tables(spark, source)
    papers = build_papers(counted_marks(data, all_contests(data), loose_apart=True))
    claims = materialize_claims(build_profile(papers.where(IS_VALID)))
    return fit_plackett_luce(claims, all_candidacies(data)).selectExpr(
        "oie_id", "coie_id", "n_picks", f"{_contest_share_expr('worth')} AS strength"
    )


def precinct_blocs(
    spark: SparkSession,
    source: Source,
    n_blocs: int = 5,
    min_marks: int = 20,
    seed: int = 42,
) -> DataFrame:
    """Cluster precincts by each party's share of their first choices.

    `distance` is the distance from a precinct to the centroid of its bloc.
    """
    data = open_tables(spark, source)
    party_counts = materialize(
        count_first_choices(data, precinctinfo="precinctinfo")
        .join(all_candidacies(data), "coie_id")
        .join(data.party.selectExpr("id AS party_id"), "party_id", "left_semi")
        .groupBy("precinctinfo", "party_id")
        .agg(F.expr("sum(n_marks) AS n_marks"))
    )
    pivoted_counts = (
        party_counts.groupBy("precinctinfo").pivot("party_id").sum("n_marks")
    )
    mark_count_exprs = ", ".join(
        f"coalesce(`{party}`, 0)" for party in pivoted_counts.columns[1:]
    )
    precinct_features = (
        pivoted_counts.selectExpr(
            "precinctinfo", f"CAST(array({mark_count_exprs}) AS array<bigint>) AS marks"
        )
        .selectExpr("*", "aggregate(marks, 0L, (total, n) -> total + n) AS n_marks")
        .where(f"n_marks >= {min_marks:d}")
        .selectExpr(
            "precinctinfo", "n_marks", "transform(marks, n -> n / n_marks) AS point"
        )
    )
    return cluster_points(precinct_features, "precinctinfo", n_blocs, seed).selectExpr(
        "precinctinfo", "n_marks", "cluster AS bloc", "distance"
    )


def predict_second_choice(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Predict each valid held-out paper's second choice from its first, to forecast transfers.

    The prediction is the most common second choice among training papers with the same first
    choice. Where there are few of those, a prior based on contest-wide popularity dominates.
    """
    data = open_tables(spark, source)
    papers = (
        build_papers(counted_marks(data, all_contests(data)))
        .where(IS_VALID)
        .selectExpr(
            "*", "marks[0].coie_id AS first_coie_id", "get(marks, 1).coie_id AS coie_id"
        )
    )
    counts = _aggregate_training_counts(
        papers, hold_out_every, "first_coie_id", "coie_id"
    )
    training_counts = counts.where("ballot_id IS NULL")
    second_choice_counts = training_counts.where("coie_id IS NOT NULL")
    priors = materialize(
        all_candidacies(data)
        .selectExpr("oie_id", "coie_id", "1D AS points")
        .union(second_choice_counts.select("oie_id", "coie_id", "papers"))
        .union(
            training_counts.selectExpr(
                "oie_id", "first_coie_id", f"{_FIRST_CHOICE_WEIGHT}D * papers"
            )
        )
        .groupBy("oie_id", "coie_id")
        .agg(F.expr("sum(CAST(points AS decimal(20,2))) AS points"))
        .selectExpr(
            "*", f"{_PRIOR_SECOND_CHOICES} * {_contest_share_expr('points')} AS prior"
        )
    )
    # Among second choices never observed for a first choice, only the highest prior can win.
    top_candidacies = priors.groupBy("oie_id").agg(
        F.expr(
            "slice(sort_array(collect_list(struct(-prior, coie_id))), 1, 2).coie_id AS top"
        )
    )
    fallback_pairs = priors.join(top_candidacies, "oie_id").selectExpr(
        "coie_id", "explode(top)", "0L"
    )
    predictions = (
        second_choice_counts.select("first_coie_id", "coie_id", "papers")
        .union(fallback_pairs)
        .where("coie_id <> first_coie_id")
        .join(priors, "coie_id")
        .groupBy("first_coie_id")
        .agg(
            F.expr("min(struct(-papers - prior, coie_id)).coie_id AS predicted_coie_id")
        )
    )
    return (
        counts.where("ballot_id IS NOT NULL AND coie_id IS NOT NULL")
        .join(materialize_lookup(predictions), "first_coie_id")
        .selectExpr(
            "ballot_id",
            "oie_id",
            "first_coie_id",
            "coie_id AS actual_coie_id",
            "predicted_coie_id",
        )
    )


def form_error_risk(
    spark: SparkSession, source: Source, hold_out_every: int = 5
) -> DataFrame:
    """Predict the probability of a form error on each held-out paper, to target voter education.

    The baseline error odds are adjusted sequentially for slate length, precinct and contest.
    Smoothing shrinks the adjustment for groups with few papers.
    """
    data = open_tables(spark, source)
    papers = (
        build_papers(
            counted_marks(data, all_contests(data)).where("ballot_id IS NOT NULL")
        )
        .join(get_ballot_headers(data), "ballot_id", "left")
        .selectExpr(
            "*", "xxhash64(precinctinfo) AS precinct", f"NOT {IS_VALID} AS faulty"
        )
    )
    counts = _aggregate_training_counts(papers, hold_out_every, "precinct", "faulty")
    training_filter = "ballot_id IS NULL"
    n_papers_expr = "sum(papers)"
    n_faulty_expr = "sum(if(faulty, papers, 0))"
    base_rate_row = (
        counts.where(training_filter)
        .selectExpr(f"({n_faulty_expr} + 1) / ({n_papers_expr} + 2)")
        .first()
    )
    slate_lengths = data.candidate_oie.groupBy("oie_id").agg(
        F.expr("count(*) AS slate_length")
    )
    scored = counts.join(slate_lengths, "oie_id").withColumn(
        "risk", F.lit(base_rate_row[0] or 0.5)
    )

    def build_odds_expr(n_errors_expr: str) -> str:
        return f"(({n_errors_expr} + {_PRIOR_FAULTS}) / ({n_papers_expr} - {n_errors_expr} + {_PRIOR_FAULTS}))"

    # Decimal sums are order-independent, so results are exactly reproducible.
    n_expected_expr = "double(sum(CAST(papers * risk AS decimal(28,12))))"
    adjusted_risk_expr = "coalesce(risk * factor / (1 - risk + risk * factor), risk)"
    for feature in ("slate_length", "precinct", "oie_id"):
        odds_ratios = (
            scored.where(training_filter)
            .groupBy(feature)
            .agg(
                F.expr(
                    f"{build_odds_expr(n_faulty_expr)} / {build_odds_expr(n_expected_expr)} AS factor"
                )
            )
        )
        scored = scored.join(materialize_lookup(odds_ratios), feature, "left")
        scored = scored.withColumn("risk", F.expr(adjusted_risk_expr)).drop("factor")
    return scored.where(f"NOT {training_filter}").select(
        "ballot_id", "oie_id", "faulty", "risk"
    )


def _aggregate_training_counts(
    papers: DataFrame, hold_out_every: int, *features: str
) -> DataFrame:
    """Count papers by contest and features. Held-out rows keep `ballot_id`; training rows get null."""
    held_out_id_expr = (
        f"if(ballot_id % {hold_out_every:d} = 0, ballot_id, NULL) AS ballot_id"
    )
    return materialize(
        papers.groupBy(F.expr(held_out_id_expr), "oie_id", *features).agg(
            F.expr("count(*) AS papers")
        )
    )


def project_from_early_votes(
    spark: SparkSession, source: Source, hold_out_every: int = 3
) -> DataFrame:
    """Project the final first-choice shares of held-out closed contests from their early ballots.

    The training contests are used to estimate the fraction of votes cast late, and each party's
    lift among late voters relative to its early share.
    """
    data = open_tables(spark, source)
    mark_counts = (
        with_contest_id(
            data, count_first_choices(data, cast_day="date(cast_timestamp)")
        )
        .join(all_contests(data), "oie_id")
        .join(all_elections(data), "election_id")
        .selectExpr("*", "cast_day < poll_date AS is_early")
        .groupBy("coie_id")
        .agg(
            *exprs("sum(n_marks) AS n_all", "sum(if(is_early, n_marks, 0)) AS n_early")
        )
    )
    shares = materialize(
        get_contest_candidacies(data, closed_contests(data))
        .join(mark_counts, "coie_id", "left")
        .fillna(0, ["n_all", "n_early"])
        .selectExpr("*", f"{_contest_sum_expr('n_early')} AS early_marks")
        .where("early_marks >= 20")
        .selectExpr(
            "oie_id",
            "coie_id",
            "struct(party_id) AS party",
            "n_all",
            "n_all - n_early AS n_late",
            f"{_contest_sum_expr('n_all - n_early')} AS late_marks",
            f"{_contest_share_expr('n_early')} AS early_share",
            f"{_contest_share_expr('n_early + 1')} AS smoothed_share",
            f"{_contest_share_expr('n_all')} AS final_share",
            f"oie_id % {hold_out_every:d} = 0 AS is_held_out",
        )
    )
    training_shares = shares.where("NOT is_held_out")
    late_fraction = (
        training_shares.selectExpr("sum(n_late) / sum(n_all)").first()[0] or 0.0
    )
    n_expected_expr = "double(sum(CAST(smoothed_share * late_marks AS decimal(28,12))))"
    lift_expr = f"(sum(n_late) + {_PRIOR_LATE_MARKS}) / ({n_expected_expr} + {_PRIOR_LATE_MARKS})"
    late_share_expr = _contest_share_expr("smoothed_share * coalesce(lift, 1)")
    return (
        shares.where("is_held_out")
        .join(
            training_shares.groupBy("party").agg(F.expr(f"{lift_expr} AS lift")),
            "party",
            "left",
        )
        .selectExpr(
            "oie_id",
            "coie_id",
            "early_share",
            "final_share",
            f"{1 - late_fraction!r}D * early_share + {late_fraction!r}D * {late_share_expr} AS projected_share",
        )
    )


def _contest_sum_expr(value_expr: str) -> str:
    """Return SQL for a window sum over a contest's candidacies, added in a deterministic order."""
    return f"""sum({value_expr}) OVER (
        PARTITION BY oie_id ORDER BY coie_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)"""


def _contest_share_expr(value_expr: str) -> str:
    return f"(double({value_expr}) / {_contest_sum_expr(value_expr)})"
