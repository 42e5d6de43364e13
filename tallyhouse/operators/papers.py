"""From single marks to papers and profiles.

Frames of papers have the columns `oie_id`, `marks` (see `tallyhouse.functions.papers`),
`has_ballot` and `papers`, the number of equal papers that the row stands for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.papers import (
    CHOICES,
    IS_COUNTABLE,
    IS_RANKABLE,
    normalize_marks,
)
from tallyhouse.operators.ballot_shuffle import get_ballot_keys


def build_papers(marks: DataFrame, *extra_keys: str) -> DataFrame:
    """One paper per ballot and contest. Marks without ballot or `loose_id` share one per contest.

    The marks must carry `copies` and be few for each ballot id, as those of `counted_marks` are.
    """
    paper = normalize_marks("collect_list(struct(preference_num, coie_id, copies))")
    return (
        marks.groupBy(*get_ballot_keys(marks), "oie_id", *extra_keys)
        .agg(F.expr(f"{paper} AS marks"))
        .selectExpr("*", "ballot_id IS NOT NULL AS has_ballot", "1L AS papers")
    )


def build_countable_papers(marks: DataFrame, *extra_keys: str) -> DataFrame:
    """`papers_of` for jobs that count rankings. A paper with too many for a bigint is an error."""
    message = """concat(
        'Ballot ', ballot_id, ' repeats its ranks in contest ', oie_id, ' so often that its ',
        'rankings cannot be counted. validate_and_quarantine sets repeated marks aside.')"""
    return build_papers(marks, *extra_keys).where(
        f"assert_true({IS_COUNTABLE}, {message}) IS NULL"
    )


def build_profile(papers: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge equal papers of a contest, so that later steps work once per way of voting."""
    return papers.groupBy("oie_id", *extra_keys, "has_ballot", "marks").agg(
        F.expr("sum(papers) AS papers")
    )


def split_loose_marks(papers: DataFrame) -> DataFrame:
    """Give each mark of a loose paper a row of its own, so that all rows read as whole papers."""
    pieces = f"if({IS_RANKABLE}, array(marks), transform(marks, m -> array(m)))"
    return papers.withColumn("marks", F.expr(f"explode({pieces})"))


def explode_choices(masked_papers: DataFrame) -> DataFrame:
    """Whom each paper votes for: a row per `coie_id` and `preference_num`, with its `votes`.

    Eliminated candidacies must be masked as null. Exhausted rankings get a row of nulls. A paper
    has at least the row with `choice_no` 0, and some of its rows may have no votes.
    """
    return explode_with_position(masked_papers, CHOICES, "choice").selectExpr(
        "*",
        "choice.coie_id",
        "choice.preference_num",
        "papers * choice.rankings AS votes",
    )


def explode_with_position(papers: DataFrame, entries: str, name: str) -> DataFrame:
    """Explode an array that is never empty into columns `name` and `<name>_no`.

    As a column of its own it is compiled, and the outer explode adds no filter that repeats it.
    """
    return (
        papers.selectExpr("*", f"{entries} AS entries")
        .selectExpr("*", f"posexplode_outer(entries) AS ({name}_no, {name})")
        .drop("entries")
    )
