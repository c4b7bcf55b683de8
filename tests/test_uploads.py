"""Test parsing of uploaded exports using synthetic, deliberately malformed files."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from gainsmith.operators import uploads
from tests.comparing import assert_same_rows

HEADER = "Price,symbol,trade_type,TRADE_DATE,quantity"


@pytest.fixture
def parse(table):
    def parse_files(*texts):
        common_fields = {
            "account_id": 1,
            "file_kind": "tradebook",
            "uploaded_at": datetime(2025, 5, 1),
        }
        files = [
            common_fields | {"file_id": file_id, "file_text": text}
            for file_id, text in enumerate(texts)
        ]
        return uploads.parse_lines(table("broker_files", files))

    return parse_files


def test_lines_are_parsed_or_quarantined_with_line_numbers(parse):
    lines = [
        HEADER,
        '1.5," A,""B""",sell,2024-02-29,""',
        "",
        '1,A"B,sell,2024-02-29,1',
        "1,A,sell,2024-02-29",
        "x,A,sell,2023-02-29,1",
        "1.00001,A,sell,2024-02-29,1",
        ",,,,",
    ]
    parsed_df = parse("\ufeff" + "\r\n".join(lines))
    assert_same_rows(
        uploads.get_trade_lines(parsed_df).drop("file_id", "account_id"),
        [
            (2, ' A,"B"', "sell", date(2024, 2, 29), None, Decimal("1.5")),
            (8, *[None] * 5),
        ],
    )
    reasons = {4: "bad_fields", 5: "bad_fields", 6: "bad_date", 7: "bad_number"}
    assert_same_rows(
        uploads.get_unreadable_lines(parsed_df).drop("file_id", "account_id"),
        [(line_no, reason, lines[line_no - 1]) for line_no, reason in reasons.items()],
    )


def test_empty_file_or_bad_header_yields_one_error_row(parse):
    parsed_df = parse(None, "\ufeff", f"\n{HEADER}", f"{HEADER},price\n1,A,sell,,1,1")
    assert_same_rows(
        parsed_df.select("file_id", "line_no", "reason", "raw_line"),
        [
            (0, 0, "empty_file", None),
            (1, 0, "empty_file", None),
            (2, 1, "bad_header", ""),
            (3, 1, "bad_header", f"{HEADER},price"),
        ],
    )


def test_long_lines_and_large_files_are_not_truncated(parse):
    escaped_quotes = 'a""' * 100_000
    many_fields = '"a",' * 100_000
    parsed_df = parse(
        f'{HEADER}\n1,"{escaped_quotes}",sell,,1\n{many_fields}'
        + "\n1,A,buy,,1" * 20_000
    )
    lengths_df = uploads.get_trade_lines(parsed_df).selectExpr(
        "length(symbol) AS length"
    )
    assert_same_rows(lengths_df.groupBy("length").count(), [(200_000, 1), (1, 20_000)])
    assert_same_rows(
        uploads.get_unreadable_lines(parsed_df).select("raw_line"), [(many_fields,)]
    )
