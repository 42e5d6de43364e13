"""Changes to the stored rounds and the elimination flags. Each returns the new table or rows."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tallyhouse.functions.values import exprs, compute_stored_share
from tallyhouse.operators.contests import get_contest_candidacies
from tallyhouse.operators.numbering import get_max_id, number_rows
from tallyhouse.operators.runoff import FINAL_TALLY, explode_round_tallies
from tallyhouse.sources.schemas import CANDIDATE_OIE, TABULATION_RESULT
from tallyhouse.sources.tables import ElectionData

# What a count did, as conditions on the rows that pass while each of its two tables is written.
_ROW_METRICS = {
    "rows_removed": "fate = 'removed'",
    "rows_stored": "fate = 'stored'",
    "rows_kept": "fate IS NULL",
}
_FLAG_METRICS = {
    "n_zero_vote": "fate = 'zero_vote'",
    "n_eliminated": "fate = 'last_place'",
    "n_continuing": "fate = 'continuing'",
    "n_reinstated": "fate = 'continuing' AND eliminated_tf",
}
COUNT_METRICS = (*_ROW_METRICS, *_FLAG_METRICS)


class AppliedCount(NamedTuple):
    """The tables to write. Only once they are written can `figures()` tell what changed."""

    tables: dict[str, DataFrame]
    figures: Callable[[], dict[str, int]]


def stored_results(data: ElectionData) -> DataFrame:
    """The stored rounds, with their candidacy as `coie_id`."""
    return data.tabulationresult.withColumnRenamed("candidate_oie_id", "coie_id")


def get_latest_results(data: ElectionData) -> DataFrame:
    """One stored row per candidacy and label: of several, the one with the highest id."""
    return (
        stored_results(data)
        .groupBy("coie_id", "voting_round")
        .agg(
            *exprs(
                "max_by(votesreceived, id) AS votes",
                "max_by(pctvotesforoffice, id) AS share",
            )
        )
    )


def clear_contest_results(data: ElectionData, contests: DataFrame) -> DataFrame:
    """The stored rows of all other contests, and those with a null or unknown candidacy."""
    return _flag_removed_results(data, contests).where("fate IS NULL").drop("fate")


def _flag_removed_results(data: ElectionData, contests: DataFrame) -> DataFrame:
    """All stored rows. The `fate` of those of the given contests is 'removed'."""
    candidacies = get_contest_candidacies(data, contests)
    fates = candidacies.selectExpr("coie_id AS candidate_oie_id", "'removed' AS fate")
    return data.tabulationresult.join(fates, "candidate_oie_id", "left")


def build_result_rows(
    data: ElectionData, rounds: DataFrame, order: Sequence[str]
) -> DataFrame:
    """Rows (coie_id, round_no, votes, total) in stored form, with ids after all stored ones."""
    return _to_result_schema(
        number_rows(rounds, order, "id", get_max_id(data.tabulationresult) + 1)
    )


def _to_result_schema(rounds: DataFrame) -> DataFrame:
    return rounds.selectExpr(
        "id",
        "coie_id AS candidate_oie_id",
        "string(round_no) AS voting_round",
        "votes AS votesreceived",
        f"{compute_stored_share('votes', 'total')} AS pctvotesforoffice",
    )


def update_elimination_flags(data: ElectionData, flags: DataFrame) -> DataFrame:
    """The candidacy table with the flags in (coie_id, eliminated) set, and all others kept."""
    return (
        data.candidate_oie.join(
            flags.selectExpr("coie_id AS id", "eliminated"), "id", "left"
        )
        .withColumn("eliminated_tf", F.expr("coalesce(eliminated, eliminated_tf)"))
        .drop("eliminated")
    )


def reset_eliminations(data: ElectionData, contests: DataFrame) -> DataFrame:
    """The candidacy table with everyone in the given contests continuing again."""
    flags = get_contest_candidacies(data, contests).selectExpr(
        "coie_id", "false AS eliminated"
    )
    return update_elimination_flags(data, flags)


def apply_count(
    data: ElectionData, contests: DataFrame, counts: DataFrame
) -> AppliedCount:
    """The results and candidacy tables after a count of the given contests.

    Their old rounds go, even where the count gave none, and each of their candidacies is
    eliminated unless it is in the last round. Other contests are left alone.

    The figures are observed by the very tasks that write the tables. So they cost no pass of their
    own, and can't differ from what was written.
    """
    observations = []

    def observed(rows: DataFrame, figures: dict[str, str]) -> DataFrame:
        observations.append(Observation())
        counters = exprs(
            *(f"count_if({test}) AS {name}" for name, test in figures.items())
        )
        return rows.observe(observations[-1], *counters)

    def figures() -> dict[str, int]:
        return {
            name: n
            for observation in observations
            for name, n in observation.get.items()
        }

    rounds = explode_round_tallies(counts).drop("rounds", "tally")
    added = build_result_rows(data, rounds, ["oie_id", "round_no", "coie_id"])
    rows = observed(_union_old_and_new_results(data, contests, added), _ROW_METRICS)
    candidacies = observed(
        _candidacies_with_outcome(data, contests, counts), _FLAG_METRICS
    )
    return AppliedCount(_build_updated_tables(rows, candidacies), figures)


def preview_count(
    data: ElectionData, contests: DataFrame, counts: DataFrame
) -> dict[str, DataFrame]:
    """The tables of `apply_count` without any action, as a view needs them. New ids are all 0."""
    added = _to_result_schema(explode_round_tallies(counts).selectExpr("*", "0L AS id"))
    rows = _union_old_and_new_results(data, contests, added)
    return _build_updated_tables(
        rows, _candidacies_with_outcome(data, contests, counts)
    )


def _union_old_and_new_results(
    data: ElectionData, contests: DataFrame, added: DataFrame
) -> DataFrame:
    return _flag_removed_results(data, contests).unionByName(
        added.selectExpr("*", "'stored' AS fate")
    )


def _candidacies_with_outcome(
    data: ElectionData, contests: DataFrame, counts: DataFrame
) -> DataFrame:
    voted_for = counts.selectExpr(
        "rounds", "explode(rounds[0].coie_id) AS coie_id"
    ).selectExpr(
        "coie_id",
        f"if(array_contains({FINAL_TALLY}.coie_id, coie_id), 'continuing', 'last_place') AS fate",
    )
    fates = (
        get_contest_candidacies(data, contests)
        .join(voted_for, "coie_id", "left")
        .selectExpr("coie_id AS id", "coalesce(fate, 'zero_vote') AS fate")
    )
    return data.candidate_oie.join(fates, "id", "left")


def _build_updated_tables(
    rows: DataFrame, candidacies: DataFrame
) -> dict[str, DataFrame]:
    flag = F.expr("coalesce(fate <> 'continuing', eliminated_tf)")
    flagged = candidacies.withColumn("eliminated_tf", flag)
    return {
        "tabulationresult": rows.where("NOT fate <=> 'removed'").select(
            TABULATION_RESULT.columns
        ),
        "candidate_oie": flagged.select(CANDIDATE_OIE.columns),
    }
