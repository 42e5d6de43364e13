"""Test the physical plan properties required to run at scale."""

import re

import pytest
from tallyhouse.operators.contests import closed_contests
from tallyhouse.plans import integrity, preferences, setup, tally, turnout
from tests.support.compare import assert_same_rows, query_sql_definition


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def parse_shuffle_keys(plan):
    return re.findall(r"hashpartitioning\((.*), \d+\)", re.sub(r"#\d+L?", "", plan))


def test_audit_sample_applies_window_group_limit_before_shuffle(
    spark, small_sample, plan_of
):
    assert "row_number(), 50, Partial" in plan_of(
        integrity.audit_sample(spark, small_sample)
    )


def test_audit_sample_is_salted_above_group_limit_threshold(
    spark, small_sample, plan_of
):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 10)
    sample_df = integrity.audit_sample(session, small_sample)
    assert "pmod(hash(ticket" in plan_of(sample_df)
    assert_same_rows(sample_df, query_sql_definition(small_sample, "audit_sample"))


@pytest.mark.parametrize(
    "query",
    [
        tally.ballot_rankings,
        tally.effective_choices,
        tally.round_decision,
        integrity.identical_ballot_runs,
        integrity.repeat_voters,
        preferences.split_tickets,
        setup.shuffle_ballot_lines,
        turnout.turnout_by_day,
    ],
)
def test_plan_has_no_python_udf_cross_join_or_single_partition(
    spark, small_sample, plan_of, query
):
    slow_operators = "Python|Arrow|Pandas|CartesianProduct|NestedLoop|SinglePartition"
    assert not re.findall(slow_operators, plan_of(query(spark, small_sample)))
