"""Tests for the query plan properties that keep the dashboard fast on large tables."""

import re

import pytest

from forecourt.queries import QUERIES
from tests.support import get_query_plan, get_sample_dataset_path


@pytest.fixture
def plan(spark):
    return lambda name: get_query_plan(
        QUERIES[name](spark, get_sample_dataset_path("sf0.001")), "formatted"
    )


def test_date_filter_is_pushed_down_to_scan(plan):
    assert re.search(
        r"PushedFilters: .*GreaterThanOrEqual\(processing_date,",
        plan("weekly_snapshot_diff"),
    )


def test_cards_join_detail_pages_without_checkpoint(plan):
    assert "ExistingRDD" not in plan("card_detail_price_mismatch")


@pytest.mark.parametrize("name", ["newest_cars", "balanced_state_sample"])
def test_top_n_limit_is_applied_before_shuffle(plan, name):
    assert re.search(r"row_number\(\), \d+, Partial", plan(name))


@pytest.mark.parametrize(
    "name", ["parse_result_pages", "parse_detail_pages", "csv_row_counts"]
)
def test_documents_are_parsed_in_the_jvm(plan, name):
    assert not re.search("Python|InPandas|InArrow", plan(name))
