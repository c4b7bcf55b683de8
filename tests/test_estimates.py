"""Test sketch error bounds and model quality on held-out data."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import date
from math import ceil, floor, isfinite
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from gainsmith.jobs import learning
from gainsmith.models.anomalies import score_anomalies
from gainsmith.models.buy_values import estimate_buy_values
from gainsmith.models.investor_types import (
    FEATURE_COLUMNS,
    cluster_investors,
    trading_profiles,
)
from gainsmith.models.sale_period import predict_sale_periods
from gainsmith.operators.sketches import estimate_sale_value_quantiles
from gainsmith.operators.statements import union_statements
from gainsmith.plans.definitions import load_sql_definition
from gainsmith.plans.estimates import queries
from gainsmith.plans.inputs import load_matching, load_statements
from gainsmith.policy import ENACTED
from gainsmith.sources.tables import InputTables, load, table_path
from tests.comparing import assert_same_rows, run_sql
from tests.made_up import round_to_cents, stated, make_trade


@pytest.fixture
def large_dir(data_root):
    """Return a dataset with enough positions and values to exceed the sketches' capacity."""
    return f"{data_root}/sf0.1"


@pytest.fixture(params=["awkward_dir", "sample_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def load_sells_with_symbols(data_dir):
    columns = "account_id, symbol, trade_date, trade_value"
    _, rows = run_sql(
        f"SELECT {columns} FROM ({load_sql_definition('sell_values')})", data_dir
    )
    return [
        (
            account,
            symbol,
            ENACTED.before if day and day < ENACTED.cutoff else ENACTED.after,
            value,
        )
        for account, symbol, day, value in rows
        if symbol is not None
    ]


def test_approx_distinct_sellers_within_error_bounds(spark, data_dir):
    sellers = defaultdict(list)
    for account, symbol, period, _ in load_sells_with_symbols(data_dir):
        sellers[symbol, period].append(account)
        sellers[symbol, "Whole year"].append(account)
    rows = queries.approx_distinct_sellers(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows], [(*key, len(ids)) for key, ids in sellers.items()]
    )
    pairs = [(row.approx_sellers, len(set(sellers[row[:2]]))) for row in rows]
    assert all(
        abs(estimate - exact) <= max(0.2 * exact, 3) for estimate, exact in pairs
    )
    assert (
        np.mean(
            [abs(estimate - exact) <= max(0.05 * exact, 1) for estimate, exact in pairs]
        )
        >= 0.95
    )


def test_approx_sale_value_quantiles_within_error_bounds(spark, data_dir):
    groups = defaultdict(list)
    for _, symbol, period, value in load_sells_with_symbols(data_dir):
        if value is not None:
            groups[symbol, period].append(value)
    rows = queries.approx_sale_value_quantiles(spark, data_dir).collect()
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key, len(values)) for key, values in groups.items()],
    )
    for row in rows:
        values = sorted(groups[row[:2]])
        for quantile, estimate in zip((0.5, 0.9, 0.99), row[3:]):
            assert estimate in values
            assert bisect_right(values, estimate) >= floor(
                (quantile - 0.005) * len(values)
            )
            assert bisect_left(values, estimate) < ceil(
                (quantile + 0.005) * len(values)
            )


def test_quantiles_preserve_decimal_precision_for_large_sales(table):
    sale = make_trade("A", "sell", "2024-06-03", "123456789.1234", "98765432.1987")
    (row,) = estimate_sale_value_quantiles(table("tradebook", [sale])).collect()
    assert set(row[3:]) == {round_to_cents(sale["quantity"] * sale["price"])}


def test_approx_heavy_positions_within_error_bounds(spark, data_dir):
    counts = Counter(sell[:2] for sell in load_sells_with_symbols(data_dir))
    rows = queries.approx_heavy_positions(spark, data_dir).collect()
    total = counts.total()
    assert {row[:2] for row in rows} >= {
        key for key, count in counts.items() if count >= 0.002 * total
    }
    for row in rows:
        assert row.all_sell_rows == total
        assert (
            counts[row[:2]]
            >= 0.001 * total
            >= abs(row.approx_sell_rows - counts[row[:2]])
        )


@pytest.mark.parametrize(
    ("scale", "labels", "accuracy"), [("sf0.01", 250, 0.87), ("sf0.1", 2000, 0.925)]
)
def test_sale_period_accuracy_on_held_out_reviews(
    spark, data_root, store, scale, labels, accuracy
):
    reviews = load(spark, f"{data_root}/{scale}", "period_reviews")
    publication = learning.publish_sale_period_predictions(
        InputTables.load(spark, f"{data_root}/{scale}"), reviews, store.path
    )
    predictions = {
        row[:3]: row.predicted_period
        for row in publication.table(learning.PREDICTIONS_TABLE).collect()
    }
    labelled_reviews = [
        row for row in reviews.collect() if row.verdict in ("before", "after")
    ]
    training_keys = {
        row[1:4] for row in labelled_reviews if row.reviewed_on < date(2025, 6, 1)
    }
    is_correct = [
        predictions[row[1:4]] == row.verdict
        for row in labelled_reviews
        if row[1:4] in predictions and row[1:4] not in training_keys
    ]
    assert len(is_correct) >= labels and np.mean(is_correct) >= accuracy
    assert_same_rows(
        publication.table(learning.QUALITY_TABLE),
        [(len(is_correct), float(np.mean(is_correct)))],
    )


def test_held_out_reviews_do_not_leak_into_predictions(spark, awkward_dir):
    matching = load_matching(spark, awkward_dir)
    reviews = load(spark, awkward_dir, "period_reviews")
    predictions = predict_sale_periods(matching, reviews).collect()
    assert_same_rows(
        predictions,
        predict_sale_periods(matching, reviews.filter("reviewed_on < '2025-06-01'")),
    )
    entry_keys = (
        matching.statements.select("account_id", "type", "symbol").dropna().distinct()
    )
    assert_same_rows([row[:3] for row in predictions], entry_keys)
    assert all(0 <= row.probability_before <= 1 for row in predictions)


def test_buy_value_estimates_beat_zero_gain_baseline(spark, sample_dir, store):
    publication = learning.publish_buy_value_estimates(
        load_statements(spark, sample_dir), store.path
    )
    holdout_df = publication.table(learning.PREDICTIONS_TABLE).filter(
        "account_id % 5 = 0 AND buy_value > 0"
    )
    log_cost, log_proceeds, log_estimate = np.log(
        np.array(
            holdout_df.select(
                "buy_value", "sell_value", "estimated_buy_value"
            ).collect(),
            float,
        )
    ).T
    errors = [
        float(np.abs(prediction - log_cost).mean())
        for prediction in (log_estimate, log_proceeds)
    ]
    assert len(log_cost) >= 500 and errors[0] <= 0.75 * errors[1]
    assert_same_rows(
        publication.table(learning.QUALITY_TABLE), [(len(log_cost), *errors)]
    )


def test_gains_and_held_out_costs_do_not_leak_into_estimates(spark, awkward_dir):
    statements = load_statements(spark, awkward_dir)
    modified_df = statements.withColumns(
        {
            "buy_value": F.expr("if(account_id % 5 = 0, 7 * buy_value, buy_value)"),
            "realized_pnl": F.lit(1),
        }
    )
    estimates = estimate_buy_values(statements).drop("buy_value").collect()
    assert_same_rows(estimates, estimate_buy_values(modified_df).drop("buy_value"))
    assert len(estimates) == statements.filter("sell_value > 0").count()
    assert all(
        isfinite(row.estimated_buy_value) and row.estimated_buy_value > 0
        for row in estimates
    )


def test_investor_clusters_have_low_within_cluster_variance(spark, data_dir):
    rows = queries.cluster_investors(spark, data_dir).collect()
    assert_same_rows(
        [row[:-1] for row in rows],
        run_sql(load_sql_definition("trading_profiles"), data_dir)[1],
    )
    points = np.array([[row[name] for name in FEATURE_COLUMNS] for row in rows])
    points = (points - points.mean(axis=0)) / points.std(axis=0)
    labels = np.array([row.cluster_no for row in rows])
    centroids = np.array(
        [points[labels == cluster_no].mean(axis=0) for cluster_no in range(5)]
    )
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (
        squared_distances[np.arange(len(rows)), labels].sum()
        <= 0.57 * (points**2).sum()
    )
    assert (squared_distances.argmin(axis=1) == labels).mean() >= 0.95


@pytest.mark.parametrize(("prices", "clusters"), [([10, 10], 1), ([10, 10, 99], 2)])
def test_cluster_count_is_capped_by_distinct_profiles(table, prices, clusters):
    rows = [
        make_trade("A", "buy", "2024-06-03", 1, price, account)
        for account, price in enumerate(prices)
    ]
    clustered_df = cluster_investors(trading_profiles(table("tradebook", rows)))
    assert {row.cluster_no for row in clustered_df.collect()} == set(range(clusters))


def test_injected_anomalies_rank_highest(books):
    # Four statement rows are deliberately corrupted; the others match their trades.
    random, trades, rows = Random(5), [], []
    for account in range(400):
        quantity = random.randint(1, 50)
        price = random.randint(95, 105)
        trades.append(make_trade("A", "sell", "2024-06-03", quantity, price, account))
        rows.append(
            stated(
                "A",
                quantity,
                quantity * random.randint(90, 100),
                quantity * price,
                account,
            )
        )
    rows[0]["quantity"] *= 10
    rows[1]["realized_pnl"] += 500
    rows[2]["symbol"] = "AA"
    rows[3]["sell_value"] *= 2
    inputs = books(trades, rows)
    instruments = inputs.trades.selectExpr(
        "symbol", "'share' AS asset_class"
    ).distinct()
    scored_df = score_anomalies(
        union_statements(inputs.short_term, inputs.long_term),
        inputs.trades,
        instruments,
    )
    top_anomalies = {
        row.account_id: row.main_signal
        for row in scored_df.filter("audit_rank <= 4").collect()
    }
    assert set(top_anomalies) == {0, 1, 2, 3} and top_anomalies[1] == "arithmetic"


def test_every_statement_row_is_scored_and_ranked(spark, awkward_dir):
    scored_rows = queries.score_statement_anomalies(spark, awkward_dir).collect()
    assert (
        sum(row.row_count for row in scored_rows)
        == load_statements(spark, awkward_dir).count()
    )
    for term in ("short_term", "long_term"):
        ranks, scores = zip(
            *sorted(
                (row.audit_rank, row.anomaly_score)
                for row in scored_rows
                if row.type == term
            )
        )
        assert ranks == tuple(range(1, len(ranks) + 1))
        assert list(scores) == sorted(scores, reverse=True) and all(
            map(isfinite, scores)
        )


def test_anomaly_score_auc_against_audit_findings(spark, sample_dir):
    join_keys = ["account_id", "type", "symbol"]
    scored_df = queries.score_statement_anomalies(spark, sample_dir)
    max_scores = scored_df.groupBy(join_keys).max("anomaly_score")
    audits = spark.read.parquet(table_path(sample_dir, "statement_audits"))
    rows = (
        audits.withColumnRenamed("term", "type")
        .dropna()
        .join(max_scores, join_keys)
        .collect()
    )
    defective_scores = np.array([row[-1] for row in rows if row.finding != "sound"])
    valid_scores = np.array([row[-1] for row in rows if row.finding == "sound"])
    assert (defective_scores[:, None] > valid_scores).mean() >= 0.85
