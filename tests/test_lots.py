"""Test FIFO lot matching by running totals against a queue-based reference implementation."""

from collections import defaultdict, deque
from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from hypothesis import HealthCheck, Phase, given
from hypothesis import settings as trials
from hypothesis import strategies as st

from gainsmith.operators.lot_reports import loss_sales_rebought
from gainsmith.operators.lots import TradeHistory, match_fifo_lots, get_open_lots
from gainsmith.operators.running import GROUP_ROWS_SETTING
from gainsmith.plans.definitions import load_sql_definition
from tests.comparing import assert_matches_sql, assert_same_rows
from tests.made_up import make_trade


def reference_fifo_lots(trades):
    """Return matched lots as (sell ID, buy ID, quantity) and open lots as (buy ID, quantity)."""
    queues, matched_lots = defaultdict(deque), []
    for row in sorted(
        trades,
        key=lambda row: (row.trade_date, row.executed_at or datetime.max, row.trade_id),
    ):
        queue, quantity = queues[row.account_id, row.symbol], row.quantity
        if row.trade_type == "buy":
            queue.append([row.trade_id, quantity])
            continue
        while quantity and queue:
            matched_quantity = min(quantity, queue[0][1])
            matched_lots.append((row.trade_id, queue[0][0], matched_quantity))
            quantity, queue[0][1] = (
                quantity - matched_quantity,
                queue[0][1] - matched_quantity,
            )
            if not queue[0][1]:
                queue.popleft()
        if quantity:
            matched_lots.append((row.trade_id, None, quantity))
    return matched_lots, [lot for queue in queues.values() for lot in queue]


def assert_matches_reference_fifo(history):
    matched_lots, open_lots = reference_fifo_lots(history.trades.collect())
    assert_same_rows(
        match_fifo_lots(history).select("sell_trade_id", "buy_trade_id", "quantity"),
        matched_lots,
    )
    assert_same_rows(
        get_open_lots(history).select("buy_trade_id", "quantity"), open_lots
    )


@pytest.mark.parametrize("group_rows", ["20", "250000"])
def test_fifo_matches_reference_on_edge_cases(table, settings, awkward, group_rows):
    with settings({GROUP_ROWS_SETTING: group_rows}):
        assert_matches_reference_fifo(
            TradeHistory.of(table("tradebook", awkward["tradebook"]))
        )


@trials(
    max_examples=6,
    deadline=None,
    database=None,
    derandomize=True,
    phases=[Phase.generate],
    suppress_health_check=list(HealthCheck),
)
@given(
    st.lists(
        st.tuples(
            st.sampled_from("AB"), st.booleans(), st.integers(0, 3), st.integers(1, 4)
        ),
        min_size=30,
    )
)
def test_fifo_matches_reference_on_generated_trades(table, trade_specs):
    rows = [
        make_trade(
            symbol,
            "sell" if is_sell else "buy",
            date(2024, 7, 21) + timedelta(day_offset),
            Decimal(half_units) / 2,
            1,
        )
        for symbol, is_sell, day_offset, half_units in trade_specs
    ]
    assert_matches_reference_fifo(TradeHistory.of(table("tradebook", rows)))


def test_rebuys_with_skewed_position_avoid_extra_trade_shuffle(
    spark, table, settings, shuffled
):
    trade_specs = (
        ("buy", "2024-05-02", 10),
        ("sell", "2024-05-03", 7),
        ("buy", "2024-05-06", 10),
    )
    rows = [
        make_trade("A", side, trade_date, 1, price, account)
        for account in [0] * 200 + [*range(1, 201)] * 20
        for side, trade_date, price in trade_specs
    ]
    tradebook_df = table("tradebook", rows)
    results = []

    def collect_rebuys():
        results.extend(loss_sales_rebought(TradeHistory.of(tradebook_df)).collect())

    with settings({GROUP_ROWS_SETTING: "200"}):
        # All trades shuffle twice (by ID, by position); then only sales and the skewed position.
        assert shuffled("Records", collect_rebuys) < 3 * len(rows)
    assert sorted((row.realized_pnl, row.rebuy_count) for row in results) == (
        [(-3, 20)] * 4000 + [(-3, 200)] * 200
    )
    assert not spark.catalog.listTables(pattern="gainsmith_*")


def test_skewed_position_does_not_reshuffle_other_positions(table, settings, shuffled):
    rows = [
        make_trade(
            "A",
            side,
            date(2024, 1, 1) + timedelta(day_offset + lag_days),
            1,
            price,
            account,
        )
        for account in [0] * 20 + [*range(1, 301)]
        for day_offset in range(0, 40, 2)
        for side, lag_days, price in (("buy", 0, 10), ("sell", 40, 12))
    ]
    history = TradeHistory.of(table("tradebook", rows))
    with settings({GROUP_ROWS_SETTING: "200"}):
        assert shuffled(
            "Records", lambda: loss_sales_rebought(history).collect()
        ) < 2.5 * len(rows)


def test_rebuys_match_sql_on_edge_cases_with_skewed_positions(
    table, settings, awkward, awkward_dir
):
    with settings({GROUP_ROWS_SETTING: "20"}):
        rebuys_df = loss_sales_rebought(
            TradeHistory.of(table("tradebook", awkward["tradebook"]))
        )
        assert assert_matches_sql(
            rebuys_df, load_sql_definition("loss_sales_rebought"), awkward_dir
        )


def test_holding_becomes_long_term_after_365_days(table):
    rows = [make_trade("A", "buy", "2023-07-24", 2, 10)]
    rows += [
        make_trade("A", "sell", sell_date, quantity, 12)
        for sell_date, quantity in (("2024-07-23", 1), ("2024-07-24", 3))
    ]
    lots_df = match_fifo_lots(TradeHistory.of(table("tradebook", rows))).select(
        "type", "quantity", "realized_pnl"
    )
    assert_same_rows(
        lots_df, [("short_term", 1, 2), ("long_term", 1, 2), ("uncovered", 2, None)]
    )


def test_position_quantity_can_exceed_64_bits(table):
    max_quantity = "99999999999999.9999"
    rows = [
        make_trade("A", side, "2024-05-02", max_quantity, 1)
        for side in ["buy"] * 12 + ["sell"] * 11
    ]
    assert_matches_reference_fifo(TradeHistory.of(table("tradebook", rows)))
