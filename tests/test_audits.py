"""Test margins and audit assertions against exhaustive small changes and random large ones."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations_with_replacement, permutations

import pytest

from tallyhouse.operators.upsets import MAX_WORK
from tallyhouse.plans import audits
from tests.support import by_hand
from tests.support.compare import assert_same_rows
from tests.support.elections import (
    make_election,
    get_candidacy_letters,
    make_random_contests,
)
from tests.support.messy import make_messy_tables


def can_flip(in_total, not_in_total, slate, leader, n_changes):
    """Check by brute force if replacing `n_changes` rankings in `in_total` unseats the leader."""
    possible = [
        order for n in range(1, len(slate) + 1) for order in permutations(slate, n)
    ]
    for removed in combinations_with_replacement(set(in_total), n_changes):
        if Counter(removed) <= Counter(in_total):
            unchanged = list((Counter(in_total) - Counter(removed)).elements())
            for added in combinations_with_replacement(possible, n_changes):
                final_round = by_hand.count([*unchanged, *added], not_in_total)[-1]
                if final_round.get(leader, 0) < max(final_round.values()):
                    return True
    return False


def move_votes(in_total, not_in_total, slate, row):
    """Move `row.at_most` votes from the leader to the weakest rivals and return the final round."""
    rankings = [*in_total, *not_in_total]
    leader = row.leader_coie_id
    votes = by_hand.tally(rankings, slate)
    for _ in range(row.decisive_round):
        votes = by_hand.tally(
            rankings, {c for c in votes if votes[c] > min(votes.values())}
        )
    leader_indices = [
        i for i, r in enumerate(rankings) if leader in by_hand.tally([r], votes)
    ]
    rivals = set(votes) - {leader} or {min(set(slate) - {leader})}
    assert row.at_most <= len(leader_indices)
    for i in leader_indices[: row.at_most]:
        votes[rival := min(rivals, key=votes.__getitem__)] += 1
        rankings[i] = [rival if coie == leader else coie for coie in rankings[i]]
    return by_hand.count(rankings[: len(in_total)], rankings[len(in_total) :])[-1]


@pytest.mark.parametrize(
    ("letters", "max_work"), [("ABC", 0), ("ABCD", MAX_WORK), ("ABCD", 5)]
)
def test_lower_and_upper_flip_bounds_hold(spark, folder_of, letters, max_work):
    tables = make_random_contests(40, letters, max_copies=4)
    papers = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    rows = audits.fewest_changes_to_flip(spark, folder_of(tables), max_work).collect()
    max_changes = 3 if len(letters) == 3 else 1
    assert len(rows) == 40 and any(row.at_least > 1 for row in rows)
    for row in rows:
        contest = *by_hand.rankings(papers[row.oie_id]), slates[row.oie_id]
        assert row.leader_coie_id == by_hand.leader(by_hand.count(*contest[:2])[-1])
        assert 1 <= row.at_least <= row.at_most
        assert not can_flip(
            *contest, row.leader_coie_id, min(row.at_least - 1, max_changes)
        )
        final_round = move_votes(*contest, row)
        assert final_round.get(row.leader_coie_id, 0) < max(final_round.values())


def test_close_elimination_sets_flip_margin_despite_wide_final_lead(spark, folder_of):
    folder = folder_of(make_election("40xA 31xBA 28xCB", "61xA 40xB", "5xA"))
    assert_same_rows(
        audits.fewest_changes_to_flip(spark, folder).drop("status", "total"),
        [
            (1, 101, 2, True, 2, 0),
            (2, 200, 11, True, 11, 0),
            (3, 300, None, None, None, None),
        ],
    )


def compute_margin(row, in_total, not_in_total, slate):
    def parse_ids(text):
        return {int(coie) for coie in text.split("|") if coie}

    def count_doubled_votes(side, standing):
        votes = by_hand.tally([*in_total, *not_in_total], standing)
        return (
            len(in_total)
            if side == "half"
            else 2 * sum(votes[coie] for coie in parse_ids(side))
        )

    lead = count_doubled_votes(row.stronger, set(slate) - parse_ids(row.out))
    lead -= count_doubled_votes(row.weaker, parse_ids(row.standing))
    return lead if "half" in (row.stronger, row.weaker) else lead // 2


@pytest.mark.parametrize("max_work", [MAX_WORK, 20])
def test_changed_outcome_violates_at_least_one_assertion(spark, folder_of, max_work):
    tables = make_random_contests(60, "ABCDE", max_copies=12)
    rng = random.Random(0)
    papers = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    plan = defaultdict(list)
    for row in audits.risk_limiting_audit(
        spark, folder_of(tables), max_work=max_work
    ).collect():
        plan[row.oie_id].append(row)
    n_upsets = 0
    for oie_id, slate in slates.items():
        in_total, not_in_total = by_hand.rankings(papers[oie_id])
        winner = by_hand.find_winner(in_total, not_in_total)
        assert {row.winner_coie_id for row in plan[oie_id]} == {winner} - {None}
        if winner is None or plan[oie_id][0].assertion_no is None:
            continue
        assert all(
            0 < c.margin == compute_margin(c, in_total, not_in_total, slate)
            for c in plan[oie_id]
        )
        for _ in range(300):
            n_changes = rng.randint(1, len(in_total) // 3)
            altered = [rng.sample(slate, rng.randint(1, len(slate))) for _ in range(2)]
            actual = rng.sample(in_total, len(in_total) - n_changes) + rng.choices(
                altered, k=n_changes
            )
            if by_hand.find_winner(actual, not_in_total) != winner:
                n_upsets += 1
                assert any(
                    compute_margin(c, actual, not_in_total, slate) <= 0
                    for c in plan[oie_id]
                )
    assert n_upsets > 100


def test_assertions_and_flip_bounds_hold_on_messy_data(spark, messy):
    tables = make_messy_tables()
    papers = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    contests = {
        oie_id: (*by_hand.rankings(papers[oie_id]), slates[oie_id]) for oie_id in slates
    }
    plan = (
        audits.risk_limiting_audit(spark, messy).dropna(subset="assertion_no").collect()
    )
    assert plan and all(
        c.margin == compute_margin(c, *contests[c.oie_id]) for c in plan
    )
    flips = audits.fewest_changes_to_flip(spark, messy).dropna().collect()
    assert flips
    for row in flips:
        final_round = move_votes(*contests[row.oie_id], row)
        assert row.at_least <= row.at_most
        assert final_round.get(row.leader_coie_id, 0) < max(final_round.values())


def test_sample_size_grows_as_margin_shrinks(spark, folder_of):
    tables = make_election("600xA 400xB", "520xA 480xB", "5xA 3xB 2xC", "600xA 400xB")
    del tables["ballot"][-50:]
    plans = audits.risk_limiting_audit(spark, folder_of(tables))

    def sample_size(diluted_margin):
        return math.ceil(
            math.log(0.05, 1 - diluted_margin / 2 / audits.ERROR_INFLATION)
        )

    assert_same_rows(
        plans.select("oie_id", "sample_size", "full_hand_count").distinct(),
        [
            (1, sample_size(0.2), False),
            (2, sample_size(0.04), False),
            (3, 10, True),
            (4, sample_size(0.1), False),
        ],
    )


def find_min_upset_gap(rankings, total, standing, leader, path_gap=0, batch_gaps=None):
    """Return the minimax vote gap to tie or eliminate the leader, over all elimination orders."""
    votes = by_hand.tally(rankings, standing)
    rivals = standing - {leader}
    min_votes = min(votes[coie] for coie in standing)
    majority_gap = 2 * votes[leader] - total
    elim_gaps = {
        coie: max(votes[coie] - min_votes, majority_gap, path_gap) for coie in standing
    }
    if batch_gaps:
        elim_gaps = {
            c: min(gap, max(batch_gaps[c], path_gap)) for c, gap in elim_gaps.items()
        }
    upset_gaps = [math.inf]
    for rival in rivals:
        tie_gap = max(votes[leader] - votes[rival], total - 2 * votes[rival], path_gap)
        upset_gaps += [elim_gaps[leader], tie_gap]
        remaining = standing - {rival}
        upset_gaps.append(
            find_min_upset_gap(
                rankings, total, remaining, leader, elim_gaps[rival], elim_gaps
            )
        )
    return min(upset_gaps)


def test_upset_search_matches_brute_force(spark, folder_of):
    tables = make_random_contests(50, "ABCDEF", max_copies=9)
    papers = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    for row in audits.fewest_changes_to_flip(spark, folder_of(tables)).collect():
        in_total, not_in_total = by_hand.rankings(papers[row.oie_id])
        slate = set(slates[row.oie_id])
        gap = find_min_upset_gap(
            [*in_total, *not_in_total], len(in_total), slate, row.leader_coie_id
        )
        assert (row.at_least, row.is_exact) == (max(1, (gap + 1) // 2), True)


def test_assertions_hold_for_large_slates_and_overvotes(spark, folder_of):
    rng = random.Random(0)

    def make_clear_win(n_candidacies):
        minors = get_candidacy_letters(n_candidacies)[2:]
        papers = [
            f"{rng.randint(3, 6)}x{minor}{rng.choice(minors)}A" for minor in minors
        ]
        return " ".join(["200xA", "190xB", *papers])

    tables = make_election(
        *map(make_clear_win, (17, 30, 70)), "1xA" + "(BCDEFGHIJK)" * 10 + " 1xB"
    )
    papers = by_hand.papers(tables)
    slates = by_hand.get_slates(tables)
    folder = folder_of(tables)
    plan = audits.risk_limiting_audit(spark, folder, max_work=MAX_WORK).collect()
    flips = audits.fewest_changes_to_flip(spark, folder, MAX_WORK).collect()
    flips = {row.oie_id: row for row in flips}
    for oie_id in (1, 2, 3):
        in_total, not_in_total = by_hand.rankings(papers[oie_id])
        rows, lead = [row for row in plan if row.oie_id == oie_id], len(
            in_total
        ) - 2 * 190
        assert all(
            row.margin == compute_margin(row, in_total, not_in_total, slates[oie_id])
            for row in rows
        )
        assert not rows[0].full_hand_count
        min_margin = min(row.margin for row in rows)
        flip = flips[oie_id]
        assert flip.at_least == (min_margin + 1) // 2
        # With 70 candidacies, B is closer to the minor ones than to A, and there are too many
        # elimination orders for an exact search.
        assert rows[0].is_exact == flip.is_exact == (min_margin == lead) == (oie_id < 3)
    assert min(row.margin for row in plan if row.oie_id == 4) == 10**10 - 1
    assert flips[4].at_least == 10**10 // 2
