"""Test the matching rules and tax reports against hand-calculated results."""

from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from gainsmith.operators import tax
from gainsmith.operators.conservation import conservation_check
from gainsmith.operators.matching import Matching
from gainsmith.policy import CUTOFF_DAY_BEFORE, ENACTED, HALF_EVEN
from tests import one_investor
from tests.comparing import assert_same_rows
from tests.made_up import stated, make_trade

BEFORE = "Before 2024-07-23"
AFTER = "After 2024-07-23"
SHORT, LONG = "short_term", "long_term"


@pytest.fixture
def investor(books):
    return books(
        one_investor.TRADES, one_investor.SHORT_TERM_ROWS, one_investor.LONG_TERM_ROWS
    )


def select_assigned_dates(gains_df):
    return gains_df.selectExpr(
        "type", "symbol", "string(trade_date)", "date_group", "match_method"
    )


def parse_amounts(text):
    return [Decimal(amount) for amount in text.split()]


def test_assigns_date_period_and_match_method(investor):
    assert_same_rows(
        select_assigned_dates(Matching.of(investor).gains()),
        [
            (SHORT, "EXA", "2024-06-20", BEFORE, "exact"),
            (SHORT, "EDGE", "2024-07-23", AFTER, "exact"),
            (SHORT, "SPLIT", "2024-07-01", BEFORE, "fallback"),
            (SHORT, "MIX", "2024-06-03", BEFORE, "fallback"),
            (SHORT, "FRAC", "2024-04-03", BEFORE, "fallback"),
            (SHORT, "TRAP", "2024-10-07", AFTER, "exact"),
            (SHORT, "GHOST", None, AFTER, "unmatched"),
            (SHORT, "A&B", "2025-01-06", AFTER, "exact"),
            (LONG, "MIX", "2024-11-05", AFTER, "residual"),
            (LONG, "OLD", "2024-04-15", BEFORE, "residual"),
            (LONG, "FRAC", "2024-04-03", BEFORE, "residual"),
            (LONG, "TRAP", None, AFTER, "unmatched"),
        ],
    )


def test_period_and_whole_year_tax_reports(investor):
    gains_df = Matching.of(investor).counted_gains
    period_rows = [
        (BEFORE, SHORT, 4, "1812.4288 242.4288 242.4288 0", "15.0%", "36.36"),
        (AFTER, SHORT, 4, "840 -130 30 -160", "20.0%", "0"),
        (BEFORE, LONG, 2, "987.4712 297.4712 300 -2.5288", "10.0%", "29.75"),
        (AFTER, LONG, 2, "710 300 300 0", "12.5%", "37.50"),
    ]
    year_rows = [
        (SHORT, 8, "2652.4288 112.4288 272.4288 -160", "15.0%", "16.86"),
        (LONG, 4, "1697.4712 597.4712 600 -2.5288", "10.0%", "59.75"),
    ]
    for build_report, rows in (
        (tax.tax_by_period, period_rows),
        (tax.tax_whole_year, year_rows),
    ):
        expected = [
            (1, *keys, *parse_amounts(totals), rate, Decimal(tax_due))
            for *keys, totals, rate, tax_due in rows
        ]
        assert_same_rows(build_report(gains_df), expected)


def test_inclusive_cutoff_assigns_cutoff_date_to_before_period(investor):
    gains_df = (
        Matching.of(investor, CUTOFF_DAY_BEFORE).gains().filter("symbol = 'EDGE'")
    )
    assert_same_rows(
        select_assigned_dates(gains_df),
        [(SHORT, "EDGE", "2024-07-23", "Before 23-July-2024", "exact")],
    )


def test_custom_cutoff_and_rate(investor):
    policy = replace(
        ENACTED, cutoff=date(2025, 1, 1), short_rate_after=Decimal("0.1725")
    )
    report_df = tax.tax_by_period(Matching.of(investor, policy).gains(), policy)
    row = report_df.filter(
        "type = 'short_term' AND date_group = 'After 2025-01-01'"
    ).first()
    assert (row.trade_count, row.rate_percent, row.tax_calculated) == (
        2,
        "17.25%",
        Decimal("1.73"),
    )


def test_rejects_rate_with_more_than_four_decimal_places():
    with pytest.raises(ValueError, match="four decimal places"):
        replace(ENACTED, long_rate_after=Decimal("0.12345"))


def test_conservation_check_detects_duplicated_and_dropped_rows(books):
    duplicated_account = 1
    dropped_account = 2
    mixed_account = 3
    repeated_account = 4
    trades = [
        make_trade("A", "sell", trade_date, 1, 100, account)
        for trade_date in ("2024-06-03", "2024-08-01")
        for account in (duplicated_account, mixed_account)
    ]
    trades += [
        make_trade("B", "sell", None, 1, 100, account)
        for account in (dropped_account, mixed_account)
    ]
    trades += [make_trade("C", "sell", "2024-06-03", 1, 600, repeated_account)]
    short_term = [
        stated(symbol, 1, 1, 100, account)
        for symbol, account in zip(
            "ABAB", (duplicated_account, dropped_account, mixed_account, mixed_account)
        )
    ]
    short_term += [stated("C", 1, 1, value, repeated_account) for value in (100, 200)]
    matching = Matching.of(
        books(trades, short_term, [stated("C", 1, 1, 300, repeated_account)])
    )

    assert_same_rows(
        conservation_check(matching.statements, matching.gains()),
        [
            (duplicated_account, 1, 2, 0, 1, False),
            (dropped_account, 1, 0, 1, 0, False),
            (mixed_account, 2, 2, 1, 1, False),
            (repeated_account, 3, 3, 0, 0, True),
        ],
    )
    assert matching.long_term_matches().first().trade_date is None


def test_equal_residuals_are_counted_without_join_fan_out(books):
    short_term = [stated("A", 1, 1, 100)] * 5000
    long_term = [stated("A", 1, 499, 500)] * 4000
    matching = Matching.of(
        books([make_trade("A", "sell", "2024-06-03", 1, 600)], short_term, long_term)
    )
    row = tax.tax_by_period(matching.counted_gains).filter("type = 'long_term'").first()
    assert (row.trade_count, row.tax_calculated) == (20_000_000, 2_000_000)
    assert matching.counted_gains.count() == 9000


def test_half_even_reports_round_to_even_and_skip_null_symbols(books):
    long_term = [stated("A", 1, 0, "0.05"), stated(None, 1, 0, "0.20")]
    for policy, expected in (
        (ENACTED, (2, Decimal("0.03"))),
        (HALF_EVEN, (1, Decimal("0.02"))),
    ):
        row = tax.tax_whole_year(
            Matching.of(books([], [], long_term), policy).gains(), policy
        ).first()
        assert (row.trade_count, row.tax_calculated) == expected
