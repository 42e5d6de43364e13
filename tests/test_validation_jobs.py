"""Tests for splitting a dataset into valid and quarantined rows."""

import pytest
from tallyhouse.operators import frames
from tallyhouse.plans import validation
from tests.support.compare import assert_same_rows, collect_rows

CHECKS = (
    validation.check_required_and_length,
    validation.check_unique_keys,
    validation.check_foreign_keys,
    validation.check_jurisdiction_and_type,
)


@pytest.fixture(scope="module")
def validated(spark, messy, tmp_path_factory):
    target = str(tmp_path_factory.mktemp("validated"))
    validation.validate_and_quarantine(spark, messy, target)
    return target


@pytest.mark.parametrize("check", CHECKS)
def test_validated_dataset_passes_checks(spark, validated, check):
    assert check(spark, validated).isEmpty()


@pytest.mark.parametrize("check", CHECKS[1:3])
def test_shuffle_join_fallback_finds_same_violations(spark, messy, monkeypatch, check):
    expected = collect_rows(check(spark, messy))
    monkeypatch.setattr(frames, "MAX_BROADCAST_ROWS", 0)
    assert_same_rows(check(spark, messy), expected)
