"""Test matching gains to runs of consecutive sells against a brute-force search."""

from collections import defaultdict
from datetime import date
from decimal import Decimal
from itertools import combinations
from random import Random

import pytest

from gainsmith.operators.lots import TradeHistory
from gainsmith.operators.matching import Matching, is_guessed
from gainsmith.operators.running import GROUP_ROWS_SETTING
from gainsmith.operators.subsets import match_sale_subsets
from tests.comparing import assert_same_rows
from tests.made_up import stated, make_trade

DAY = date(2024, 6, 3)


def sells_match_gain(sells, gain):
    sell_value = sum(sell["quantity"] * sell["price"] for sell in sells)
    quantity = sum(sell["quantity"] for sell in sells)
    return quantity == gain.quantity and abs(sell_value - gain.sell_value) <= Decimal(
        "0.01"
    )


def make_statement_row(sells, value_offset="0"):
    sell_value = sum(sell["quantity"] * sell["price"] for sell in sells) + Decimal(
        value_offset
    )
    quantity = sum(sell["quantity"] for sell in sells)
    return stated("A", quantity, 1, round(sell_value, 4), sells[0]["account_id"])


def test_matches_brute_force_search(books):
    rng, trades, short_term = Random(3), [], []
    for account in range(60):
        sample_amounts = lambda: (
            rng.choice([1, 2, "2.5"]),
            rng.choice([10, 11, "10.0041"]),
        )
        sells = [
            make_trade("A", "sell", DAY, *sample_amounts(), account)
            for _ in range(rng.randint(1, 40))
        ]
        ignored_sells = [sells[0], make_trade("A", "sell", None, 1, 10, account)]
        trades += [*sells, *ignored_sells, make_trade("A", "buy", DAY, 1, 10, account)]
        for value_offset in ("0", "0.01", "-0.0101", "0.5"):
            start, end = sorted(rng.sample(range(len(sells) + 1), 2))
            short_term.append(make_statement_row(sells[start:end], value_offset))
    short_term += [
        stated("A", None, 1, 10),
        stated("A", 0, 0, 0),
        stated(None, 1, 1, 10),
        *[stated("B", 1, 1, 10)] * 2,
    ]
    inputs = books(trades, short_term, short_term[::2])
    gains_df = Matching.of(inputs).gains()
    history = TradeHistory.of(inputs.trades)
    sells_by_position = defaultdict(list)
    for sell in history.sells().trades.orderBy("trade_id").collect():
        sells_by_position[sell.account_id, sell.symbol].append(sell)

    results = match_sale_subsets(gains_df, history).collect()
    assert (
        sum(gain.gain_rows for gain in results) == gains_df.filter(is_guessed()).count()
    )
    assert {gain.status for gain in results} == {
        "found",
        "no_run_fits",
        "no_amounts",
        "no_sells",
    }
    for gain in results:
        sells = sells_by_position[gain.account_id, gain.symbol]
        runs = (
            sells[start:end] for start, end in combinations(range(len(sells) + 1), 2)
        )
        matches = [
            (len(run), run[0].trade_id, run[-1].trade_id)
            for run in runs
            if sells_match_gain(run, gain)
        ]
        assert (gain.sets_found, gain.status == "found") == (
            len(matches),
            bool(matches),
        )
        if matches:
            assert (
                gain.sell_count,
                gain.first_trade_id,
                gain.last_trade_id,
            ) == matches[0]


@pytest.mark.parametrize("group_rows", ["1000", "250000"])
def test_finds_known_matches_regardless_of_sell_count(books, settings, group_rows):
    trades, short_term, expected = [], [], []
    for size in (32, 33, 5000):
        overrides = {1: (3, 11), 2: (4, 12), size - 2: (3, 11), size - 1: (4, 12)}
        overrides[size // 2] = (5, 13)
        sells = [
            make_trade("A", "sell", DAY, *overrides.get(index, (1, 10)), size)
            for index in range(size)
        ]
        trades += sells
        for run, match_count in (
            (sells[1:3], 2),
            ([sells[size // 2]], 1),
            (sells[3:-2], 1),
        ):
            short_term.append(make_statement_row(run))
            boundary_ids = run[0]["trade_id"], run[-1]["trade_id"]
            expected.append((size, "found", match_count, len(run), *boundary_ids))
        short_term.append(make_statement_row(sells[1:3], "0.5"))
        expected.append((size, "no_run_fits", 0, None, None, None))
    inputs = books(trades, short_term)
    gains_df = Matching.of(inputs).statements.selectExpr(
        "*", "'fallback' AS match_method"
    )
    with settings({GROUP_ROWS_SETTING: group_rows}):
        result_df = match_sale_subsets(gains_df, TradeHistory.of(inputs.trades))
    result_columns = [
        "status",
        "sets_found",
        "sell_count",
        "first_trade_id",
        "last_trade_id",
    ]
    assert_same_rows(result_df.select("account_id", *result_columns), expected)
