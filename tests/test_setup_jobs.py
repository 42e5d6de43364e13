"""Tests for setup loading, election closing and blank ballot line ordering."""

from collections import Counter, defaultdict
from tallyhouse.plans import setup
from tests.support.compare import assert_same_rows, query_sql_definition, collect_rows
from tests.support.elections import make_election, make_incoming_ballot


def test_close_elections_is_idempotent(spark, messy, target):
    closed_df = setup.close_elections(spark, messy, target)
    assert_same_rows(closed_df.where("changed").select("id"), [[3]])
    unchanged_rows = [(*row[:-1], False) for row in collect_rows(closed_df)]
    assert_same_rows(setup.close_elections(spark, target), unchanged_rows)


def test_shuffle_assigns_unique_consecutive_line_numbers(spark, messy):
    lines_df = setup.shuffle_ballot_lines(spark, messy)
    assert_same_rows(
        lines_df.drop("line_no"), query_sql_definition(messy, "issue_ballots")
    )
    line_numbers = defaultdict(list)
    for line in lines_df.collect():
        line_numbers[line.voter_id, line.oie_id].append(line.line_no)
    assert all(
        sorted(nums) == list(range(1, len(nums) + 1)) for nums in line_numbers.values()
    )


def test_line_orders_are_uniform_and_independent_of_other_voters(spark, folder_of):
    def get_line_orders(voters):
        tables = make_election("0xABC", closed=False)
        tables["incoming_ballot"] = [
            make_incoming_ballot(voter, "", voter) for voter in voters
        ]
        lines_by_voter = defaultdict(dict)
        for line in setup.shuffle_ballot_lines(spark, folder_of(tables)).collect():
            lines_by_voter[line.voter_id][line.line_no] = line.coie_id
        return {
            voter: (lines[1], lines[2], lines[3])
            for voter, lines in lines_by_voter.items()
        }

    all_orders = get_line_orders(range(6_000))
    frequencies = Counter(all_orders.values())
    assert len(frequencies) == 6 and all(len(set(order)) == 3 for order in frequencies)
    assert all(abs(n - 1_000) < 120 for n in frequencies.values())
    assert get_line_orders([77, 5]) == {77: all_orders[77], 5: all_orders[5]}
