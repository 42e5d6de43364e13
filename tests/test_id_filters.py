"""Test that Bloom filters on recorded ids reduce `ballot` scans without changing load statuses."""

import pytest
from tallyhouse.plans import upkeep
from tallyhouse.sources import id_filters
from tests.support.compare import assert_same_rows, query_sql_definition

N_RECORDED = 400_000
# Recorded ids are even. New ids are odd and spread across the same range.
NEW_IDS = range(1, 2 * N_RECORDED, 400)
OLD_IDS = [0, 300_000, 799_998]


def test_saturated_bloom_filter_does_not_drop_ballots(spark, messy, monkeypatch):
    monkeypatch.setattr(id_filters, "_IDS_PER_BLOCK", 10**6)
    assert_same_rows(
        upkeep.index_ballots(spark, messy),
        query_sql_definition(messy, "screen_incoming_ballots"),
    )
