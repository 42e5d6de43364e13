"""Counting rules as SQL expressions over one round of a contest.

A round consists of the contest's `total` and the `tally` column, an array of struct<coie_id, votes>
containing only candidacies with votes. All counting methods share these rules.
"""

from __future__ import annotations

from tallyhouse.functions.values import let

# Marks with a rank greater than this are ignored.
MAX_RANK = 11

MAX_VOTES = "array_max(tally.votes)"
MIN_VOTES = "array_min(tally.votes)"
ACTIVE_VOTES = "aggregate(tally, 0L, (n, t) -> n + t.votes)"

LEADERS = let("most", MAX_VOTES, "filter(tally, t -> t.votes = most)")
LAST_PLACE = let("fewest", MIN_VOTES, "filter(tally, t -> t.votes = fewest)")
ABOVE_LAST_PLACE = let("fewest", MIN_VOTES, "filter(tally, t -> t.votes > fewest)")

# Official majority threshold: exactly half is enough, and the total includes exhausted ballots.
HALF_OF_TOTAL = f"2 * {MAX_VOTES} >= total"
# Standard instant-runoff majority threshold.
OVER_HALF_OF_ACTIVE = f"2 * {MAX_VOTES} > {ACTIVE_VOTES}"

# The outcome of a count, based on its final round. Only 'decided' has a winner.
STATUS = f"""CASE
    WHEN NOT {HALF_OF_TOTAL} THEN 'stalemate'
    WHEN size({LEADERS}) > 1 THEN 'tied'
    ELSE 'decided'
END"""

# The tally sorted by votes descending, with ties broken by id ascending.
STANDINGS = """array_sort(tally, (a, b) -> CASE
    WHEN a.votes <> b.votes THEN if(a.votes > b.votes, -1, 1)
    WHEN a.coie_id <> b.coie_id THEN if(a.coie_id < b.coie_id, -1, 1)
    ELSE 0
END)"""


def decide_round(majority_rule: str = HALF_OF_TOTAL) -> str:
    """Return the round's outcome. All tied for last are eliminated if at least two others remain."""
    return f"""CASE
        WHEN {majority_rule} THEN 'majority'
        WHEN size({ABOVE_LAST_PLACE}) >= 2 THEN 'eliminate'
        ELSE 'stalemate'
    END"""


def get_continuing_ids(majority_rule: str = HALF_OF_TOTAL) -> str:
    """Return the candidacy ids advancing to the next round, or an empty array if the count ends."""
    return f"if({decide_round(majority_rule)} = 'eliminate', {ABOVE_LAST_PLACE}.coie_id, array())"
