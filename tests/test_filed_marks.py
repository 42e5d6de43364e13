"""Test partition pruning, shuffles and results for bucketed marks partitioned by election."""

import pytest
from tallyhouse.operators.contests import closed_contests
from tallyhouse.plans import canvass, counting, election, tally, upkeep
from tests.support.compare import assert_same_rows, query_sql_definition
from tests.support.watching import list_parquet_files, corrupt_files, get_shuffle_keys


@pytest.fixture(scope="module")
def filed(spark, messy, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("filed") / "with space")
    upkeep.file_marks(spark, messy, folder, n_buckets=3)
    return folder


def corrupt_other_elections(target, election_id):
    files = list_parquet_files(f"{target}/ballot_pref")
    other_partitions = {file.parent.name for file in files} - {
        "rows",
        f"election={election_id}",
    }
    assert len(other_partitions) > 1
    corrupt_files([file for file in files if file.parent.name in other_partitions])


@pytest.mark.parametrize(
    "job",
    [tally.effective_tally, tally.ballot_rankings, canvass.precinct_round_results],
)
def test_bucketing_marks_preserves_job_results(spark, messy, filed, job):
    assert_same_rows(job(spark, filed), query_sql_definition(messy, job.__name__))


def test_bucketed_table_is_registered_when_missing_from_catalog(spark, messy, filed):
    for table in spark.catalog.listTables(pattern="tallyhouse_marks_*"):
        spark.sql(f"DROP TABLE {table.name}")
    rounds = counting.tabulate_elections(spark, filed)
    assert_same_rows(rounds, query_sql_definition(messy, "tabulate_elections"))


def test_counting_one_election_prunes_other_partitions(spark, messy, target):
    rounds = query_sql_definition(messy, "tabulate_elections")
    election_id, oie_id = rounds[0][:2]
    upkeep.file_marks(spark, messy, target)
    corrupt_other_elections(target, election_id)
    assert_same_rows(
        counting.tabulate_elections(spark, target, election_id=election_id),
        [row for row in rounds if row[0] == election_id],
    )
    state = counting.recount_contest(
        spark, target, oie_id=oie_id, election_id=election_id
    )
    assert state.dropna(subset="voting_round").count() == sum(
        row[1] == oie_id for row in rounds
    )
    with pytest.raises(Exception, match="election="):
        tally.effective_tally(spark, target).collect()


def test_run_one_election_prunes_other_partitions(spark, messy, target, tmp_path):
    expected = query_sql_definition(messy, "run_one_election")
    (election_id,) = {row[0] for row in expected if row[2]}
    upkeep.file_marks(spark, messy, target)
    corrupt_other_elections(target, election_id)
    assert_same_rows(
        election.run_one_election(spark, target, f"{tmp_path}/run"), expected
    )
