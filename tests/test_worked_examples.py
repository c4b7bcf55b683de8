"""Test queries on small synthetic boundary cases against hand-calculated results."""

from datetime import date, datetime
from decimal import Decimal as D

import pytest

from gainsmith.plans.catalog import discover_queries
from gainsmith.policy import ENACTED, RATE_NAMES
from gainsmith.policy import LONG_TERM as LONG
from gainsmith.policy import SHORT_TERM as SHORT
from tests.comparing import assert_same_rows
from tests.made_up import (
    make_revision,
    stated,
    make_trade,
    make_upload,
    write_data_folder,
)

BEFORE, AFTER = ENACTED.before, ENACTED.after
STATEMENT_HEADER = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L\n"
day = date.fromisoformat


def assert_query_result(spark, data_dir, name, expected, columns=("*",)):
    assert_same_rows(
        discover_queries()[name](spark, data_dir).select(*columns), expected
    )


@pytest.fixture(scope="module")
def taxed_dir(tmp_path_factory):
    """Write sales on and one day before the cutoff, gains at the allowances, and half-cent tax."""
    sales = [
        (1, SHORT, "A", "2024-07-22", "899.90", 1000),
        (1, SHORT, "B", "2024-07-23", 300, 500),
        (1, SHORT, "G", None, 160, 100),
        (1, LONG, "L", "2024-06-03", "99999.95", 200_000),
        (1, LONG, "M", "2024-08-01", 75_000, 200_000),
        (2, SHORT, "A", "2024-05-01", 400, 100),
        (2, SHORT, "B", "2024-09-02", 100, 200),
        (2, LONG, "L", "2024-05-02", 140, 100),
        (2, LONG, "M", "2024-09-03", "759.96", 1000),
        (3, LONG, None, None, 30, 10),
    ]
    trades, statements = [], {SHORT: [], LONG: []}
    for account, term, symbol, sell_date, cost, proceeds in sales:
        statements[term].append(stated(symbol, 1, cost, proceeds, account))
        trades += [make_trade(symbol, "sell", sell_date, 1, proceeds, account)] * bool(
            sell_date
        )
    scenario = {
        "scenario_id": 1,
        "cutoff_date": ENACTED.cutoff,
        "cutoff_inclusive": True,
    }
    return write_data_folder(
        tmp_path_factory.mktemp("taxed"),
        tradebook=trades,
        short_term_statement=statements[SHORT],
        long_term_statement=statements[LONG],
        statement_revisions=[make_revision(1, "G", "2025-04-05", "delete")],
        tax_scenarios=[
            scenario | dict(zip(RATE_NAMES, map(D, ["0.1", "0.2", "0.3", "0.4"])))
        ],
        accounts=[
            {"account_id": 1, "branch": "North", "segment": "family"},
            {"account_id": 2, "branch": "North", "previous_account_id": 1},
        ],
        instruments=[
            {"symbol": "A", "asset_class": "share", "sector": "Tech"},
            {"symbol": "B", "asset_class": "share", "sector": "Tech"},
            {"symbol": "L", "asset_class": "listed_fund"},
        ],
    )


TAX_RESULTS = {
    "tax_with_exemption": [
        (1, BEFORE, D("100000.05"), D("0.05"), D("0.01"), 10_000),
        (1, AFTER, 125_000, 0, 0, 15_625),
        (2, BEFORE, -40, 0, 0, 0),
        (2, AFTER, D("240.04"), 0, 0, D("30.01")),
        (3, AFTER, -20, 0, 0, 0),
    ],
    "tax_with_loss_setoff": [
        (1, D("100.10"), 140, D("100000.05"), 125_000, D("25668.03"), 0, 0),
        (2, 0, 0, 0, D("0.04"), D("0.01"), 0, 0),
        (3, 0, 0, 0, 0, 0, 0, 20),
    ],
    "cutoff_day_impact": [(1, 1, D("25668.03"), D("25670.03"), 2)],
    "tax_on_guessed_dates": [
        (1, 1, -60, D("25668.03"), D("25671.03"), D("25668.03")),
        (3, 1, -20, 0, 0, 0),
    ],
    "monthly_tax_accrual": [
        (1, day("2024-06-01"), D("100000.05"), D("10000.01"), D("10000.01")),
        (1, day("2024-07-01"), D("300.10"), D("10055.03"), D("55.02")),
        (1, day("2024-08-01"), 125_000, D("25680.03"), 15_625),
        (1, day("2025-03-01"), -60, D("25668.03"), -12),
        (2, day("2024-05-01"), -340, 0, 0),
        (2, day("2024-09-01"), D("340.04"), D("50.01"), D("50.01")),
        (3, day("2025-03-01"), -20, 0, 0),
    ],
    "filing_summary": [
        (1, D("100.1"), 140, D("100000.05"), 125_000, 401_600)
        + (D("25668.03"), D("22536.03"), 3132, True),
        (2, -300, 100, -40, D("240.04"), 1400, D("50.01"), 20, D("30.01"), True),
        (3, 0, 0, 0, -20, 10, 0, 0, 0, True),
    ],
    "tax_by_scenario": [
        (1, "before", SHORT, 3, 2, D("0.10"), D("30.01")),
        (1, "after", SHORT, 2, 2, 40, 20),
        (1, "before", LONG, 2, 2, D("99960.05"), D("30000.02")),
        (1, "after", LONG, 3, 3, D("125220.04"), D("50096.02")),
    ],
    "corrections_tax_impact": [(1, D("25668.03"), D("25680.03"), 12)],
    "tax_rollup": [
        ("segment", "North", "family", 1, 1, D("225240.15"), D("25668.03")),
        ("segment", "North", "unknown", 1, 1, D("0.04"), D("50.01")),
        ("segment", "unknown", "unknown", 1, 0, -20, 0),
        ("branch", "North", None, 2, 2, D("225240.19"), D("25718.04")),
        ("branch", "unknown", None, 1, 0, -20, 0),
        ("total", None, None, 3, 2, D("225220.19"), D("25718.04")),
    ],
    "top_gains_and_losses": [
        (1, "gain", 1, "M", 125_000, 125_000 / 225_300.15),
        (1, "gain", 2, "L", D("100000.05"), 100_000.05 / 225_300.15),
        (1, "gain", 3, "B", 200, 200 / 225_300.15),
        (1, "loss", 1, "G", -60, 1.0),
        (2, "gain", 1, "M", D("240.04"), 240.04 / 340.04),
        (2, "gain", 2, "B", 100, 100 / 340.04),
        (2, "loss", 1, "A", -300, 300 / 340),
        (2, "loss", 2, "L", -40, 40 / 340),
    ],
    "gains_by_sector": [
        ("share", "Tech", SHORT, BEFORE, 2, 2, D("100.10"), -300, -300),
        ("share", "Tech", SHORT, AFTER, 2, 2, 300, 0, 100),
        ("unknown", "unknown", SHORT, AFTER, 1, 1, 0, -60, -60),
        ("listed_fund", "unknown", LONG, BEFORE, 2, 2, D("100000.05"), -40, -40),
        ("unknown", "unknown", LONG, AFTER, 3, 3, D("125240.04"), -20, D("240.04")),
    ],
    "tax_by_taxpayer": [
        (1, BEFORE, SHORT, 2, D("-199.90"), 0, D("15.02")),
        (1, AFTER, SHORT, 2, 240, 48, 48),
        (1, BEFORE, LONG, 2, D("99960.05"), D("9996.01"), D("10000.01")),
        (1, AFTER, LONG, 2, D("125240.04"), D("15655.01"), D("15655.01")),
        (3, AFTER, LONG, 1, -20, 0, 0),
    ],
}


@pytest.mark.parametrize("name", TAX_RESULTS)
def test_tax_queries_return_expected_rows(spark, taxed_dir, name):
    assert_query_result(spark, taxed_dir, name, TAX_RESULTS[name])


@pytest.fixture(scope="module")
def held_dir(tmp_path_factory):
    """Write rebuys 0, 30 and 31 days after a loss, tied open losses, and an oversold position."""
    trades = [
        ("A", "buy", "2024-04-30", 10, 10),
        ("A", "buy", "2024-05-01", 10, 20),
        ("A", "sell", "2024-07-22", 12, 9),
        ("A", "buy", "2024-07-22", 2, 5),
        ("A", "sell", "2024-07-23", 4, 30),
        ("A", "buy", "2024-08-21", 1, 8),
        ("A", "buy", "2024-08-22", 1, 8),
        ("B", "buy", "2025-03-31", 1, 60),
        ("C", "buy", "2025-03-01", 1, 5),
        ("D", "buy", "2025-03-03", 1, 10),
        ("D", "sell", "2025-03-04", 3, 12),
    ]
    prices = [("A", "2024-05-31", 15), ("A", "2025-03-31", 6), ("A", "2025-03-31", 7)]
    prices += [("B", "2025-02-28", 10), ("C", "2025-04-01", 1)]
    return write_data_folder(
        tmp_path_factory.mktemp("held"),
        tradebook=[
            make_trade(*row, trade_id=trade_id)
            for trade_id, row in enumerate(trades, 1)
        ],
        short_term_statement=[stated("A", 1, 30, 100)],
        closing_prices=[
            {"symbol": symbol, "price_date": day(price_date), "close_price": price}
            for symbol, price_date, price in prices
        ],
    )


INACTIVE_MONTH_ENDS = (
    "2024-08-31 2024-09-30 2024-10-31 2024-11-30 2024-12-31 2025-01-31 2025-02-28"
)
HOLDING_RESULTS = {
    "average_cost_gains": [
        (1, "A", BEFORE, 12, 108, 180.0),
        (1, "A", AFTER, 4, 120, 52.0),
        (1, "D", AFTER, 1, 12, 10.0),
    ],
    "loss_sales_rebought": [
        (3, 1, "A", day("2024-07-22"), -32, day("2024-08-21"), 1, 1)
    ],
    "loss_harvest_candidates": [(1, "A", 1, 50, 50), (1, "B", 2, 50, 20)],
    "month_end_holdings": [
        (1, day("2024-04-30"), 1, 1, 0),
        (1, day("2024-05-31"), 1, 0, 300),
        (1, day("2024-06-30"), 1, 0, 300),
        (1, day("2024-07-31"), 1, 0, 90),
        *((1, day(month_end), 1, 0, 120) for month_end in INACTIVE_MONTH_ENDS.split()),
        (1, day("2025-03-31"), 3, 1, 66),
    ],
}


@pytest.mark.parametrize("name", HOLDING_RESULTS)
def test_holding_queries_return_expected_rows(spark, held_dir, name):
    assert_query_result(spark, held_dir, name, HOLDING_RESULTS[name])


def test_reports_each_unmatched_gain_reason(spark, tmp_path):
    sells = [("U", None, 10), ("V", "2024-05-01", 10)]
    sells += [("X", "2024-05-01", 10), ("X", "2024-09-02", 20)]
    long_term = [
        (None, 1),
        ("N", 1),
        ("U", 10),
        ("V", None),
        ("V", "10.005"),
        ("X", 20),
    ]
    data_dir = write_data_folder(
        tmp_path,
        tradebook=[
            make_trade(symbol, "sell", sell_date, 1, price)
            for symbol, sell_date, price in sells
        ],
        short_term_statement=[stated("X", 1, 0, 10)],
        long_term_statement=[
            stated(symbol, 1, 0, value) for symbol, value in long_term
        ],
    )
    expected = [
        (None, "no_symbol", None),
        ("N", "no_sells", None),
        ("U", "undated_sells", 0),
        ("V", "no_value", None),
        ("V", "value_differs", D("0.005")),
        ("X", "exact_not_subtracted", 10),
    ]
    assert_query_result(
        spark,
        data_dir,
        "explain_unmatched_gains",
        expected,
        ["symbol", "reason", "nearest_gap"],
    )


def test_reads_and_compares_statement_file_versions(spark, tmp_path):
    # The last file is deliberately malformed: it has a fifth decimal place and missing fields.
    texts = [
        STATEMENT_HEADER + "A\t1\t2\t3\t1\nA\t1\t2\t3\t1",
        '\ufeffREALIZED P&L\tsymbol\tQuantity\tBuy Value\tSell Value\r\n\r\n1.0\t"A"\t1\t2\t3\r\n'
        "1\tA\t1\t2\t3\r\n",
        STATEMENT_HEADER + "A\t1\t2\t3\t1\n A\t0.0001\t\t3\t-1\n",
        STATEMENT_HEADER,
        STATEMENT_HEADER.replace("\n", "\tNote\n"),
        STATEMENT_HEADER + "A\t0.00001\t2\t3\t1\nA\t1\n",
    ]
    files = [make_upload(file_id, SHORT, text) for file_id, text in enumerate(texts, 1)]
    data_dir = write_data_folder(tmp_path, broker_files=files)
    identical_line_keys = [(1, 2), (1, 3), (2, 3), (2, 4), (3, 2)]
    expected_lines = [
        (*line_key, 1, "A", 1, 2, 3, 1, SHORT) for line_key in identical_line_keys
    ]
    expected_lines.append((3, 3, 1, " A", D("0.0001"), None, 3, -1, SHORT))
    assert_query_result(spark, data_dir, "read_statement_files", expected_lines)
    expected_comparisons = [
        (2, 1, 1, SHORT, "equal", 0, 0),
        (3, 2, 1, SHORT, "value_mismatch", 1, 1),
        (4, 3, 1, SHORT, "row_count_mismatch", 2, 0),
        (5, 4, 1, SHORT, "column_mismatch", 0, 0),
        (6, 5, 1, SHORT, "unreadable", None, None),
    ]
    assert_query_result(spark, data_dir, "compare_file_versions", expected_comparisons)


def test_schema_inference_at_type_boundaries(spark, tmp_path):
    text = (
        "A,b,c,d,e,f\n"
        "2147483647,2147483648,9223372036854775808,2024-02-29,2023-02-29,\n"
        "-2147483648,1,1,,2023-02-28,\n"
        "short,line"
    )
    data_dir = write_data_folder(
        tmp_path, broker_files=[make_upload(1, "tradebook", text)]
    )
    expected = [
        (1, 1, "a", "int", 2, 0),
        (1, 2, "b", "bigint", 2, 0),
        (1, 3, "c", "double", 2, 0),
        (1, 4, "d", "date", 1, 1),
        (1, 5, "e", "string", 2, 0),
        (1, 6, "f", "string", 0, 2),
    ]
    assert_query_result(spark, data_dir, "infer_file_schemas", expected)


def test_renders_account_file_as_csv(spark, tmp_path):
    data_dir = write_data_folder(
        tmp_path,
        tradebook=[make_trade("A", "sell", "2024-07-22", 1, 40)],
        short_term_statement=[stated("A", 0.5, 47.125, 40)] * 2
        + [stated('a,"b', 1, None, 100)],
        long_term_statement=[stated(None, 1, 1, 1), stated("", 1, 1, 1)],
    )
    expected_csv = (
        "Symbol,Quantity,Buy Value,Sell Value,Realized P&L,trade_date,date_group,type\n"
        '"",1.0,1.0,1.0,0.0,,After 2024-07-23,long_term\n'
        '"a,""b",1.0,,100.0,,,After 2024-07-23,short_term\n'
        ",1.0,1.0,1.0,0.0,,After 2024-07-23,long_term\n"
        "A,0.5,47.125,40.0,-7.125,2024-07-22,Before 2024-07-23,short_term\n"
        "A,0.5,47.125,40.0,-7.125,2024-07-22,Before 2024-07-23,short_term\n"
    )
    assert_query_result(spark, data_dir, "render_account_files", [(1, 5, expected_csv)])


def test_money_weighted_returns(spark, tmp_path):
    year_ago = "2024-03-31"
    two_years_ago = "2023-04-01"
    year_end = "2025-03-31"
    trades = [
        # 100 doubles in a year after a stock split; short and unpriced positions are skipped.
        make_trade("SPLIT", "buy", year_ago, 10, 10, 1),
        make_trade("HELD", "sell", year_ago, 1, 999, 1),
        make_trade("UNPRICED", "buy", year_ago, 1, 999, 1),
        # 100 * 1.1**2 = 55 * 1.1 + 60.5. The position is closed, so it needs no closing price.
        make_trade("UNPRICED", "buy", two_years_ago, 2, 50, 2),
        make_trade("UNPRICED", "sell", year_ago, 1, 55, 2),
        make_trade("UNPRICED", "sell", year_end, 1, "60.5", 2),
        # A loss of exactly 99%, a purchase at year end, and a purchase after year end.
        make_trade("HELD", "buy", year_ago, 1, 100, 3),
        make_trade("HELD", "buy", year_end, "0.005", 1, 4),
        make_trade("HELD", "buy", "2025-04-01", 1, 1, 5),
    ]
    stock_split = {
        "action_id": 1,
        "symbol": "SPLIT",
        "action_kind": "split",
        "split_ratio": 2,
    }
    data_dir = write_data_folder(
        tmp_path,
        tradebook=trades,
        corporate_actions=[stock_split | {"effective_date": day("2024-10-01")}],
        closing_prices=[
            {"symbol": symbol, "price_date": day(year_end), "close_price": price}
            for symbol, price in [
                ("SPLIT", 9),
                ("SPLIT", 10),
                ("HELD", 1),
                ("UNPRICED", None),
            ]
        ],
    )
    rows = sorted(
        discover_queries()["money_weighted_returns"](spark, data_dir).collect()
    )
    assert rows == [
        (1, 2, 100, 0, 200, pytest.approx(1, abs=1e-7)),
        (2, 0, 100, D("115.5"), 0, pytest.approx(0.1, abs=1e-7)),
        (3, 0, 100, 0, 1, None),
        (4, 0, D("0.01"), 0, D("0.01"), None),
    ]


def test_statement_history_tracks_validity_intervals(spark, tmp_path):
    revisions = [
        make_revision(4, "A", "2025-04-03", "delete"),
        *[make_revision(2, "A", "2025-04-01", quantity=3)] * 2,
        make_revision(1, "A", "2025-04-01", quantity=2),
        make_revision(3, "A", "2025-04-02", "hold"),
        make_revision(5, "A", "2025-04-04", quantity=4),
    ]
    original_rows = [stated("A", 1, 1, 1), stated("A", 1, 1, 1), stated(None, 9, 1, 1)]
    data_dir = write_data_folder(
        tmp_path, short_term_statement=original_rows, statement_revisions=revisions
    )
    april = lambda day_of_month: datetime(2025, 4, day_of_month)
    expected = [
        *[(1, None, None, april(1))] * 2,
        (3, 2, april(1), april(3)),
        (4, 5, april(4), None),
        (9, None, None, None),
    ]
    columns = ["quantity", "revision_id", "valid_from", "valid_to"]
    assert_query_result(spark, data_dir, "statement_history", expected, columns)
