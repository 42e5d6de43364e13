"""Test ballot papers that expand to a very large number of rankings."""

from collections import Counter

import pytest

from tallyhouse.plans import canvass, estimates, tally, variants
from tests.support import by_hand
from tests.support.compare import assert_same_rows, query_sql_definition
from tests.support.elections import make_election


def test_large_overvote_rankings_match_full_enumeration(spark, folder_of):
    tables = make_election(f"1x(AAB){'(ABCD)' * 7} 1xA{'(ABCD)' * 5} 2xABABAB 1x-AB")
    expected = Counter(
        (ballot_id, 1, ">".join(map(str, ranking)), in_total)
        for ballot_id, ranks in by_hand.papers(tables)[1]
        for in_total, rankings in zip(
            (True, False), by_hand.rankings([(ballot_id, ranks)])
        )
        for ranking in rankings
    )
    actual = tally.ballot_rankings(spark, folder_of(tables))
    assert_same_rows(actual, [(*row, weight) for row, weight in expected.items()])


def test_rankings_of_one_paper_are_spread_across_partitions(spark, folder_of):
    rankings = tally.ballot_rankings(
        spark, folder_of(make_election("1x" + "(ABCDEFGHIJ)" * 6))
    )
    partition_ids = rankings.selectExpr("spark_partition_id() AS task")
    partition_sizes = dict(partition_ids.groupBy("task").count().collect())
    assert sum(partition_sizes.values()) == 10**6 > 3 * max(partition_sizes.values())


def test_frequent_rankings_are_exact_without_expanding_large_overvotes(
    spark, folder_of
):
    folder = folder_of(
        make_election(f"1xA{'(ABCD)' * 5} 22xABABAB 21xAB 30xABAB 40xBB", "1xAB")
    )
    actual = estimates.frequent_rankings(spark, folder)
    assert_same_rows(actual, query_sql_definition(folder, "frequent_rankings"))
    assert sorted(row.weight for row in actual.collect()) == [1, 23, 30, 40]
    overvote_folder = folder_of(make_election("1xA" + "(BCDEFGHIJK)" * 10))
    assert estimates.frequent_rankings(spark, overvote_folder).isEmpty()


def test_ranking_overflow_error_identifies_ballot_and_contest(spark, folder_of):
    folder = folder_of(make_election("1xB", "1xB 1x" + f"({'A' * 53})" * 11))
    for job in (canvass.contest_outcomes, tally.effective_tally):
        with pytest.raises(Exception, match="Ballot 3 repeats its ranks in contest 2"):
            job(spark, folder).collect()
    assert variants.tabulate_clean_papers(spark, folder).count() == 2
