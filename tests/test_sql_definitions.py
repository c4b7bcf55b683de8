"""Test that each query with an exact result matches its SQL definition run on another engine."""

import pytest

from gainsmith.operators.running import GROUP_ROWS_SETTING
from gainsmith.plans.catalog import discover_queries
from gainsmith.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql

QUERIES = discover_queries()

# These queries have no single correct result, so their guarantees are tested elsewhere.
QUERIES_WITHOUT_SQL = {
    "approx_distinct_sellers",
    "approx_heavy_positions",
    "approx_sale_value_quantiles",
    "cluster_investors",
    "estimate_missing_buy_values",
    "learn_sale_period",
    "match_sale_subsets",
    "money_weighted_returns",
    "score_statement_anomalies",
}
STREAM_BATCH_EQUIVALENTS = {
    "stream_daily_sells": "daily_sells",
    "stream_dated_gains": "attribute_gains",
    "stream_file_intake": "intake_statuses",
    "stream_period_buckets": "period_buckets",
    "stream_revised_year_tax": "revised_year_tax",
}


def assert_query_matches_sql(spark, name, data_dir):
    definition = load_sql_definition(STREAM_BATCH_EQUIVALENTS.get(name, name))
    return assert_matches_sql(QUERIES[name](spark, data_dir), definition, data_dir)


@pytest.mark.parametrize("name", sorted(QUERIES.keys() - QUERIES_WITHOUT_SQL))
def test_matches_sql_on_edge_cases(spark, awkward_dir, name):
    assert assert_query_matches_sql(spark, name, awkward_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "publish_validated_gains",
        "publish_gains_from_files",
        "tax_by_period",
        "fifo_lot_gains",
    ],
)
def test_matches_sql_on_sample_data(spark, sample_dir, name):
    assert assert_query_matches_sql(spark, name, sample_dir) > 0


@pytest.mark.parametrize(
    "name",
    [
        "average_cost_gains",
        "compare_file_versions",
        "explain_unmatched_gains",
        "fifo_lot_gains",
        "gains_by_sector",
        "off_market_trades",
        "open_lots_valuation",
        "render_account_files",
        "split_sales_by_term",
        "statement_history",
    ],
)
def test_matches_sql_with_groups_split_into_blocks(spark, settings, awkward_dir, name):
    with settings({GROUP_ROWS_SETTING: "2"}):
        assert_query_matches_sql(spark, name, awkward_dir)


@pytest.mark.parametrize(
    "name",
    [
        *sorted(QUERIES_WITHOUT_SQL),
        "clean_trades",
        "preview_sorted_gains",
        "publish_gains_from_files",
        "publish_investor_files",
        "publish_validated_gains",
        "refresh_gains_late_trades",
        "resume_branch_exports",
        "stream_dated_gains",
        "tax_by_scenario",
        "tax_by_taxpayer",
        "tax_rollup",
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, name):
    assert QUERIES[name](spark, empty_dir).collect() == []
