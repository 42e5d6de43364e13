"""Pure Python reference implementation of the tabulation rules, used to verify the Spark jobs."""

from collections import Counter, defaultdict
from fractions import Fraction
from itertools import product


def get_slates(tables):
    """Return the candidacy IDs for each existing contest."""
    slates = {contest[0]: [] for contest in tables["office_in_election"]}
    for coie_id, _, oie_id, *_ in tables["candidate_oie"]:
        slates.get(oie_id, []).append(coie_id)
    return slates


def get_closed_contest_seats(tables):
    """Return the number of seats for each contest in a closed election."""
    closed_ids = {election[0] for election in tables["election"] if election[4]}
    return {
        row[0]: row[3] for row in tables["office_in_election"] if row[2] in closed_ids
    }


def papers(tables):
    """Return each contest's ballot papers as (ballot_id, {rank: candidacy IDs}) tuples."""
    oie_by_coie = {
        coie: oie for oie, slate in get_slates(tables).items() for coie in slate
    }
    ranks_by_paper = defaultdict(lambda: defaultdict(list))
    for mark_id, ballot_id, rank, coie in tables["ballot_pref"]:
        if coie in oie_by_coie and rank is not None and 1 <= rank <= 11:
            orphan_mark_id = mark_id if ballot_id is None else None
            ranks_by_paper[oie_by_coie[coie], ballot_id, orphan_mark_id][rank].append(
                coie
            )
    papers_by_contest = defaultdict(list)
    for (oie_id, ballot_id, _), ranks in ranks_by_paper.items():
        papers_by_contest[oie_id].append((ballot_id, dict(sorted(ranks.items()))))
    return papers_by_contest


def rankings(contest_papers):
    """Return the rankings included in a contest's total and those excluded from it."""
    in_total, not_in_total = [], []
    for _, ranks in contest_papers:
        if 1 in ranks:
            in_total += product(*ranks.values())
        else:
            not_in_total += [(coie,) for marked in ranks.values() for coie in marked]
    return in_total, not_in_total


def clean_rankings(contest_papers):
    valid_rankings = []
    for ballot_id, ranks in contest_papers:
        marked = [coie for coie_ids in ranks.values() for coie in coie_ids]
        if (
            ballot_id is not None
            and 1 in ranks
            and len(marked) == len(ranks) == len(set(marked))
        ):
            valid_rankings.append(marked)
    return valid_rankings


def tally(all_rankings, active):
    votes = Counter(
        next((c for c in ranking if c in active), None) for ranking in all_rankings
    )
    votes.pop(None, None)
    return votes


def count(in_total, not_in_total=(), without=()):
    """Run an instant-runoff count and return the tally for each round."""
    all_rankings = [*in_total, *not_in_total]
    active = {coie for ranking in all_rankings for coie in ranking} - set(without)
    rounds = []
    while in_total and (votes := tally(all_rankings, active)):
        rounds.append(dict(votes))
        active = {coie for coie in votes if votes[coie] > min(votes.values())}
        if 2 * max(votes.values()) >= len(in_total) or len(active) < 2:
            break
    return rounds


def leader(votes):
    return min(votes, key=lambda coie: (-votes[coie], coie))


def find_winner(in_total, not_in_total=()):
    """Return the final round's sole leader if it has at least half of the total, else None."""
    final = (count(in_total, not_in_total) or [{}])[-1]
    leaders = [coie for coie in final if final[coie] == max(final.values())]
    return (
        leaders[0]
        if len(leaders) == 1 and 2 * final[leaders[0]] >= len(in_total)
        else None
    )


def count_transferable_vote(contest_papers, slate, seats):
    """Return STV winners as (coie_id, votes) in order, eliminating one candidacy at a time."""
    ballots = []
    for ballot_id, ranks in contest_papers:
        ranking = []
        for marked in ranks.values():
            if len(set(marked)) > 1:
                break
            ranking.append(marked[0])
        if ballot_id is not None and 1 in ranks and ranking:
            ballots.append([ranking, Fraction(1)])
    quota = len(ballots) // (seats + 1) + 1
    active, elected = set(slate), []
    while active and len(elected) < seats:
        allocations = defaultdict(list)
        for ballot in ballots:
            allocations[
                next((coie for coie in ballot[0] if coie in active), None)
            ].append(ballot)
        votes = {
            coie: sum(weight for _, weight in allocations[coie]) for coie in active
        }
        ranked = sorted(active, key=lambda coie: (-votes[coie], coie))
        with_votes = [(coie, votes[coie]) for coie in ranked if votes[coie]]
        if votes[ranked[0]] >= quota:
            for coie, total in with_votes:
                if total >= quota:
                    elected.append((coie, total))
                    active.remove(coie)
                    for ballot in allocations[coie]:
                        ballot[1] = Fraction(
                            ballot[1] * (total - quota) * 10**5 // total, 10**5
                        )
        elif len(with_votes) <= seats - len(elected):
            return elected + with_votes
        else:
            active.remove(ranked[-1])
    return elected
