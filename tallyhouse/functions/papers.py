"""SQL expressions over a paper, which holds one ballot's marks in one contest.

A paper consists of the columns `has_ballot` and `marks`, a sorted array of
struct<preference_num, coie_id, copies> with one entry per distinct mark. There are three kinds,
shown here with candidacies A, B and C:

    strict      1:A 2:B        a single ranking, A>B
    rankable    1:A 2:B 2:C    the Cartesian product of the marks at each rank: A>B and A>C
    unrankable  2:A 3:B        no rank 1 or no ballot, so each mark is a separate ranking

Every strict paper is also rankable. Nearly all papers are strict, so the expressions use that case
as a fast path and fall back to lambdas, which Spark has to interpret, only for the rest. The number
of rankings on a rankable paper grows exponentially with its duplicate ranks, so they are counted
by multiplication (`count_rankings`) and enumerated only when needed (`RANKINGS`).
"""

from __future__ import annotations

DISTINCT_RANKS = "array_distinct(marks.preference_num)"

_HAS_DUPLICATE_MARKS = "(array_max(marks.copies) > 1)"
_RANKS_ARE_SEQUENTIAL = "(marks.preference_num = sequence(1, size(marks)))"

HAS_FIRST_RANK = "(marks[0].preference_num = 1)"
IS_STRICT_RANKING = (
    f"(has_ballot AND {_RANKS_ARE_SEQUENTIAL} AND NOT {_HAS_DUPLICATE_MARKS})"
)
IS_RANKABLE = f"(has_ballot AND {HAS_FIRST_RANK})"

HAS_DUPLICATE_RANK = f"({_HAS_DUPLICATE_MARKS} OR if({_RANKS_ARE_SEQUENTIAL}, false, size({DISTINCT_RANKS}) < size(marks)))"
HAS_DUPLICATE_CANDIDACY = f"""({_HAS_DUPLICATE_MARKS}
    OR if(size(marks) = 1, false, size(array_distinct(marks.coie_id)) < size(marks)))"""
HAS_SKIPPED_RANK = f"""if(
    {_RANKS_ARE_SEQUENTIAL},
    false,
    array_max(marks.preference_num) - marks[0].preference_num >= size({DISTINCT_RANKS}))"""
HAS_MULTIPLE_RANKINGS = (
    f"({HAS_DUPLICATE_RANK} OR NOT {HAS_FIRST_RANK} AND size(marks) > 1)"
)

# The paper's marks grouped by rank.
MARKS_BY_RANK = (
    f"transform({DISTINCT_RANKS}, r -> filter(marks, m -> m.preference_num = r))"
)
# Whether a paper has too many distinct rankings to fit in one row. This requires at least 20 marks.
IS_OVERSIZED = f"""(size(marks) >= 20 AND {IS_RANKABLE}
    AND aggregate({MARKS_BY_RANK}, 1D, (n, level) -> n * size(level)) > 1000)"""
# Whether the ranking count can be doubled for the majority check without overflowing a bigint.
IS_COUNTABLE = f"""({IS_STRICT_RANKING} OR NOT {IS_RANKABLE} OR {2**62}D > aggregate(
    {MARKS_BY_RANK}, 1D, (ways, level) -> ways * aggregate(level, 0L, (n, m) -> n + m.copies)))"""

# Why a paper is invalid, or null if it is valid. A valid paper has a ballot and exactly one ranking.
INVALID_REASON = f"""CASE
    WHEN NOT has_ballot THEN 'no_ballot'
    WHEN NOT {HAS_FIRST_RANK} THEN 'no_first_rank'
    WHEN {HAS_DUPLICATE_RANK} THEN 'repeated_rank'
    WHEN {HAS_DUPLICATE_CANDIDACY} THEN 'repeated_candidacy'
END"""
IS_VALID = f"({INVALID_REASON} IS NULL)"


def normalize_marks(marks: str) -> str:
    """Sort an array of marks and merge duplicate entries, summing their copies."""
    ordered = f"sort_array({marks})"
    merged = f"""transform(array_distinct({ordered}), m -> struct(
        m.preference_num AS preference_num,
        m.coie_id AS coie_id,
        m.copies * (size({marks}) - size(array_remove({marks}, m))) AS copies))"""
    return f"if({ordered}.preference_num = sequence(1, size({ordered})), {ordered}, {merged})"


def count_marks(condition: str) -> str:
    """Count the paper's marks `m` that satisfy `condition`, including duplicates."""
    return f"aggregate(marks, 0L, (n, m) -> n + if({condition}, m.copies, 0))"


def count_rankings(condition: str) -> str:
    """Count a rankable paper's rankings in which every mark `m` satisfies `condition`."""
    count_per_rank = count_marks(f"m.preference_num = r AND ({condition})")
    return f"aggregate({DISTINCT_RANKS}, 1L, (ways, r) -> ways * {count_per_rank})"


def _ranking_struct(ids: str, n_rankings: str, in_total: str = "true") -> str:
    return f"struct({ids} AS ranking, {in_total} AS in_total, {n_rankings} AS rankings)"


def _build_rankings_expr() -> str:
    strict_ranking = _ranking_struct(
        "array_join(CAST(marks.coie_id AS array<string>), '>')", "1L"
    )
    extended_ranking = _ranking_struct(
        "concat_ws('>', head.ranking, string(m.coie_id))", "head.rankings * m.copies"
    )
    all_rankings = f"""aggregate(
        {DISTINCT_RANKS},
        array({_ranking_struct("string(NULL)", "1L")}),
        (heads, r) -> flatten(transform(
            filter(marks, m -> m.preference_num = r), m -> transform(heads, head -> {extended_ranking}))))"""
    single_marks = "transform(marks, m -> struct(m.coie_id AS id, m.preference_num = 1 AS is_first))"
    n_matching = count_marks(
        "m.coie_id = single.id AND (m.preference_num = 1) = single.is_first"
    )
    single_mark_ranking = _ranking_struct(
        "string(single.id)", n_matching, "single.is_first"
    )
    return f"""CASE
        WHEN {IS_STRICT_RANKING} THEN array({strict_ranking})
        WHEN {IS_RANKABLE} THEN {all_rankings}
        ELSE transform(array_distinct({single_marks}), single -> {single_mark_ranking})
    END"""


# The paper's distinct rankings, as array<struct<ranking, in_total, rankings>>: the candidacy ids
# joined by '>', whether the ranking starts at rank 1, and its number of occurrences. Do not use on
# oversized papers (see IS_OVERSIZED).
RANKINGS = _build_rankings_expr()


def _choice_struct(mark: str | None, n_rankings: str) -> str:
    coie_id, rank = (
        (f"{mark}.coie_id", f"{mark}.preference_num") if mark else ("NULL", "NULL")
    )
    return f"""struct(
        bigint({coie_id}) AS coie_id, int({rank}) AS preference_num, {n_rankings} AS rankings)"""


def _build_choices_expr() -> str:
    continuing_marks = "filter(marks, m -> m.coie_id IS NOT NULL)"
    n_choice_rankings = count_rankings("""CASE
            WHEN m.preference_num < choice.preference_num THEN m.coie_id IS NULL
            WHEN m.preference_num = choice.preference_num THEN m.coie_id = choice.coie_id
            ELSE true
        END""")
    votes = f"if({IS_RANKABLE}, {n_choice_rankings}, choice.copies)"
    is_eliminated = "m.coie_id IS NULL"
    exhausted = f"if({IS_RANKABLE}, {count_rankings(is_eliminated)}, {count_marks(is_eliminated)})"
    return f"""CASE
        WHEN NOT {IS_STRICT_RANKING} THEN array_append(
            transform({continuing_marks}, choice -> {_choice_struct("choice", votes)}),
            {_choice_struct(None, exhausted)})
        WHEN marks[0].coie_id IS NOT NULL THEN array({_choice_struct("marks[0]", "1L")})
        ELSE array({_choice_struct(f"get({continuing_marks}, 0)", "1L")})
    END"""


# The top continuing choices of a paper's rankings, as array<struct<coie_id, preference_num,
# rankings>>. Eliminated candidacies must be masked as null. Null choices are exhausted rankings.
CHOICES = _build_choices_expr()
