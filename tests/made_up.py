"""Test data builders. All accounts, tax references and malformed files here are synthetic."""

from collections import defaultdict
from datetime import date, datetime, time, timedelta
from decimal import ROUND_HALF_UP, Decimal
from itertools import count
from pathlib import Path
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from gainsmith.policy import ENACTED, RATE_NAMES, TERMS
from gainsmith.sources.schemas import TABLE_SCHEMAS
from gainsmith.sources.tables import table_path

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(18,4)": pa.decimal128(18, 4),
    "decimal(5,4)": pa.decimal128(5, 4),
}

_PLAIN_SYMBOLS = ["ALPHA", "BRAVO", "C&D", "ECHO"]
_MISSPELT_SYMBOLS = [
    "alpha",
    " ALPHA",
    "ALPHA\xa0",
    "ALPAH",
    "BRAV",
    "X-BETA",
    "--BEBE",
    "-BE",
]
_SPECIAL_CHARACTER_SYMBOLS = [
    "A,B",
    'Q"Q',
    "L\nF",
    "C\r\nR",
    "É",
    "é",
    "\U0001f4c8Z",
    "\uff5eZ",
    "null",
    "A B",
]
_EDGE_CASE_SYMBOLS = [None, "", " ", *_MISSPELT_SYMBOLS, *_SPECIAL_CHARACTER_SYMBOLS]
# Boundary dates: on and around the cutoff, the tax year's start and end, and 30- and 365-day gaps.
_DAYS = [date.fromisoformat(day) for day in """
        2023-04-01 2023-07-23 2023-07-24 2024-03-31 2024-04-01 2024-06-23 2024-07-22 2024-07-23
        2024-07-24 2024-08-22 2024-08-23 2024-11-02 2025-02-28 2025-03-08 2025-03-31 2025-04-01
    """.split()]
_QUANTITIES = ["1", "1", "2", "3", "5", "10", "0.5", "2.125", "0.0001", "99999.9999"]
_PRICES = [
    "10",
    "10",
    "10",
    "12.5",
    "8",
    "10.005",
    "10.015",
    "0.0033",
    "100",
    "1234567.8915",
]
_trade_ids = count(1)


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table with the input table's declared schema; missing values become null."""
    schema = pa.schema(
        (name, _ARROW_TYPES[dtype]) for name, dtype in TABLE_SCHEMAS[table_name].items()
    )
    return pa.Table.from_pylist(rows, schema)


def write_data_folder(folder: Path, **tables: list[dict]) -> str:
    """Write every input table to the folder as Parquet; omitted tables are written empty."""
    folder.mkdir(exist_ok=True)
    for table_name in TABLE_SCHEMAS:
        pq.write_table(
            make_arrow_table(table_name, tables.get(table_name, [])),
            table_path(str(folder), table_name),
        )
    return str(folder)


def _amount(value) -> Decimal | None:
    return None if value is None else Decimal(str(value))


def round_to_cents(value: Decimal) -> Decimal:
    """Round to two decimal places, with ties rounded away from zero."""
    return value.quantize(Decimal("0.01"), ROUND_HALF_UP)


def make_trade(symbol, side, day, quantity, price, account=1, **overrides) -> dict:
    """Build a tradebook row with a unique trade ID by default."""
    return {
        "trade_id": next(_trade_ids),
        "account_id": account,
        "symbol": symbol,
        "trade_type": side,
        "trade_date": date.fromisoformat(day) if isinstance(day, str) else day,
        "quantity": _amount(quantity),
        "price": _amount(price),
        "received_at": datetime(2025, 1, 1),
        **overrides,
    }


def stated(symbol, quantity, buy_value, sell_value, account=1) -> dict:
    """Build a statement row whose realized P&L is its sell value minus its buy value."""
    cost = _amount(buy_value)
    proceeds = _amount(sell_value)
    return {
        "account_id": account,
        "symbol": symbol,
        "quantity": _amount(quantity),
        "buy_value": cost,
        "sell_value": proceeds,
        "realized_pnl": None if None in (cost, proceeds) else proceeds - cost,
    }


def make_revision(revision_id, symbol, day, kind="upsert", **amounts) -> dict:
    """Build a revision of account 1's short-term statement, revised and received at midnight."""
    timestamps = dict.fromkeys(
        ("revised_at", "received_at"), datetime.fromisoformat(day)
    )
    entry_key = {"account_id": 1, "term": "short_term", "symbol": symbol}
    return {
        "revision_id": revision_id,
        **entry_key,
        "change_kind": kind,
        **amounts,
        **timestamps,
    }


def make_upload(file_id, kind, text, account=1) -> dict:
    """Build an upload row. The timestamp is fixed, so a higher file ID means a later version."""
    metadata = {"file_id": file_id, "account_id": account, "file_kind": kind}
    return {**metadata, "uploaded_at": datetime(2025, 5, 1), "file_text": text}


def _maybe_edge_case(
    random: Random, default, edge_cases: list, probability: float = 0.06
):
    return random.choice(edge_cases) if random.random() < probability else default


def _random_symbol(random: Random) -> str | None:
    return _maybe_edge_case(
        random, random.choice(_PLAIN_SYMBOLS), _EDGE_CASE_SYMBOLS, 0.3
    )


def _generate_tradebook(random: Random) -> list[dict]:
    """Generate skewed trades (a third in one position) with duplicates and varied corrections."""
    rows = []
    for trade_id in range(1, 900):
        account, symbol = (
            (1, "ALPHA")
            if trade_id % 3 == 0
            else (random.randint(-2, 45), _random_symbol(random))
        )
        day = random.choice(_DAYS)
        executed_at = datetime.combine(day, time(random.choice([0, 10, 10, 23])))
        received_at = executed_at + timedelta(
            seconds=random.choice([-1, 0, 5, 5, 5, 86_400, 86_401])
        )
        row = make_trade(
            _maybe_edge_case(random, symbol, [symbol and f"{symbol}-BE"], 0.15),
            _maybe_edge_case(
                random, random.choice(["buy", "sell"]), ["SELL", " sell", None]
            ),
            _maybe_edge_case(random, day, [None]),
            _maybe_edge_case(random, random.choice(_QUANTITIES), [None, 0, -1]),
            _maybe_edge_case(random, random.choice(_PRICES), [None, 0, "-10.005"]),
            account,
            trade_id=trade_id,
            executed_at=_maybe_edge_case(random, executed_at, [None], 0.15),
            received_at=received_at,
        )
        rows.append(row)
        while random.random() < 0.2:
            corrected_at = row["received_at"] + timedelta(
                hours=random.choice([1, 30, 9000])
            )
            corrections = [
                {"price": Decimal(11)},
                {"quantity": None},
                {"symbol": "ECHO"},
            ]
            corrections += [{"account_id": 2}, {"executed_at": corrected_at}, {}]
            row = _maybe_edge_case(
                random,
                row | random.choice(corrections) | {"received_at": corrected_at},
                [row],
                0.3,
            )
            rows.append(row)
    ambiguous_sells = [
        make_trade("TWIN", "sell", day, 1, 100, 50, trade_id=day.toordinal())
        for day in _DAYS[6:8]
    ]
    return rows + ambiguous_sells


def _statements(random: Random, tradebook: list[dict]) -> tuple[list[dict], list[dict]]:
    """Generate short- and long-term rows that match the tradebook exactly, nearly or not at all."""
    sell_totals = defaultdict(
        lambda: [[Decimal(0), Decimal(0)], [Decimal(0), Decimal(0)]]
    )
    for row in tradebook:
        if row["trade_type"] == "sell":
            symbol = row["symbol"] and row["symbol"].replace("-BE", "")
            is_after = (row["trade_date"] or date.max) >= ENACTED.cutoff
            bucket = sell_totals[row["account_id"], symbol][is_after]
            bucket[0] += row["quantity"] or 0
            bucket[1] += round_to_cents(
                (row["quantity"] or 0) * (row["price"] or Decimal(0))
            )

    def make_statement_rows(account, symbol, quantity, value) -> list[dict]:
        perturbed_values = [
            value + Decimal(delta)
            for delta in ("0.005", "-0.005", "0.0049", "0.05", "-0.0501")
        ]
        row = stated(
            _maybe_edge_case(random, symbol, _EDGE_CASE_SYMBOLS, 0.12),
            _maybe_edge_case(random, quantity, [None, 0, 1], 0.3),
            _maybe_edge_case(
                random,
                round_to_cents(value * Decimal(random.choice(["0.5", "0.9", "1.3"]))),
                [None, 0],
            ),
            _maybe_edge_case(random, value, [None, *perturbed_values], 0.3),
            account,
        )
        row["realized_pnl"] = _maybe_edge_case(
            random, row["realized_pnl"], [None, Decimal("-0.1")]
        )
        return [row] * random.choice([1] * 10 + [2, 3])

    short_term = [stated("TWIN", 1, 90, 100, 50)]
    long_term = []
    for (account, symbol), buckets in sell_totals.items():
        total_value = buckets[0][1] + buckets[1][1]
        short_term_values = [Decimal(0)]
        for _ in range(
            25 if (account, symbol) == (1, "ALPHA") else random.choice([0, 1, 1, 1, 2])
        ):
            quantity, value = random.choice(
                [*buckets, [1, round_to_cents(total_value / random.randint(2, 30))]]
            )
            short_term += make_statement_rows(account, symbol, quantity, value)
            short_term_values.append(value)
        for value in random.sample(
            short_term_values,
            random.randint(len(short_term_values) // 2, len(short_term_values)),
        ):
            long_term += make_statement_rows(
                account, symbol, random.choice(buckets)[0], total_value - value
            )
    return short_term, long_term


def _generate_revisions(random: Random) -> list[dict]:
    rows = []
    for revision_id in range(120):
        amounts = (random.choice([None, 1, 40, "75.5"]) for _ in range(3))
        row = stated(
            _random_symbol(random), *amounts, random.choice([1, 2, 3, 50, 77])
        ) | {
            "revision_id": revision_id,
            "term": _maybe_edge_case(random, random.choice(TERMS), ["Short_term"]),
            "change_kind": _maybe_edge_case(
                random, random.choice(["upsert", "delete"]), ["hold"]
            ),
            "revised_at": datetime(2025, 4, random.randint(1, 3)),
            "received_at": datetime(2025, 4, random.randint(4, 28)),
        }
        rows += [row] * random.choice([1, 1, 2])
    return rows


def _generate_file_text(random: Random, kind: str) -> str | None:
    """Generate broker export text that is usually valid and sometimes deliberately malformed."""
    symbols = ["ALPHA", "ALPHA", "BRAVO", '"A,B"', '"Q""Q"', '""', "", " É\r"]
    if kind == "tradebook":
        separator = ","
        days = ["2024-07-22", "2024-07-23", "2024-02-29", '"2025-01-05"', ""]
        column_values = {
            "symbol": symbols,
            "Trade_Type": ["sell", "sell", "buy", ""],
            "trade_date": days,
        }
        column_values |= {
            "quantity": ["1", "1", "2.0", "-0"],
            "PRICE": ["10", "10.0000", '"5"', ""],
        }
    else:
        separator = "\t"
        column_values = {
            "Symbol": [*symbols, '"T\tT"'],
            "Quantity": ["1", "007", "2147483648"],
        }
        column_values |= {
            "Buy Value": ["8", ""],
            "sell value": ["10", "20"],
            "Realized P&L": ["2", "-1.0005"],
        }
    mixed_type_values = [
        "9223372036854775807",
        "9223372036854775808",
        "-2147483648",
        "2024-01-01",
    ]
    column_values |= _maybe_edge_case(
        random,
        {},
        [{"Folio": mixed_type_values}, {'"Ü,x"': ["", "1"]}, {"": [""]}],
        0.3,
    )
    columns = random.sample(list(column_values), len(column_values))
    bad_cells = [
        'a"b',
        '"a"b',
        '"open',
        "1e3",
        "1.",
        ".5",
        "1.00001",
        "+1",
        " 1",
        "\u0661",
        "1" * 15,
    ]
    bad_cells += [
        "2023-02-29",
        "2024-7-1",
        "0000-01-01",
        "2024-07-01 ",
        f"1{separator}1",
        "1\u2028",
    ]
    corruption_rate = random.choice([0] * 6 + [0.2])
    lines = [
        separator.join(
            _maybe_edge_case(
                random, random.choice(column_values[name]), bad_cells, corruption_rate
            )
            for name in columns
        )
        for _ in range(random.randint(0, 6))
    ]
    header = separator.join(columns)
    bad_headers = [
        "",
        ";".join(columns),
        f"{header}{separator}SYMBOL",
        f'"{header}',
        f"\ufeff{header}",
    ]
    lines = [
        _maybe_edge_case(random, header, bad_headers),
        *lines,
        *random.choice([[], [""], ["", ""]]),
    ]
    text = random.choice(["", "\ufeff"]) + random.choice(["\n", "\r\n", "\n\n"]).join(
        lines
    )
    return _maybe_edge_case(random, text, [None, "", "\ufeff", f"{text}\r", text[:-3]])


def _generate_broker_files(random: Random) -> list[dict]:
    rows = []
    for account in range(100, 160):
        for kind in (
            "tradebook",
            *TERMS,
            *_maybe_edge_case(random, [], [["ledger"]], 0.2),
        ):
            text = _generate_file_text(random, kind)
            for _ in range(
                _maybe_edge_case(random, random.choice([1, 1, 2, 3]), [0], 0.04)
            ):
                text = random.choice(
                    [
                        text,
                        _generate_file_text(random, kind),
                        text and text.replace("ALPHA", "ECHO"),
                    ]
                )
                uploaded_at = datetime(2025, 5, random.randint(1, 4))
                rows.append(
                    {
                        "account_id": account,
                        "file_kind": kind,
                        "uploaded_at": uploaded_at,
                        "file_text": text,
                    }
                )
    random.shuffle(rows)
    return [row | {"file_id": file_id} for file_id, row in enumerate(rows)]


def _generate_accounts(random: Random) -> list[dict]:
    branches = [
        None,
        "",
        "North",
        "north",
        "Drü/en",
        "Drö/en",
        "a=b%20",
        "unknown",
        "_x",
        "..",
    ]
    return [
        {
            "account_id": account,
            "tax_ref": random.choice(
                [None, None, "", " ", "t1", " T1 ", "T1\xa0", "é", "É", f"U{account}"]
            ),
            "previous_account_id": _maybe_edge_case(
                random, None, [account - 1, account + 1, account, 999], 0.5
            ),
            "segment": random.choice([None, "individual", "company"]),
            "branch": random.choice(branches),
        }
        for account in range(-1, 42)
    ]


def _generate_corporate_actions(random: Random) -> list[dict]:
    symbols = [*_PLAIN_SYMBOLS, "FOX", "G-BE"]
    actions = [
        {
            "symbol": random.choice(symbols),
            "action_kind": random.choice(["rename", "rename", "split", "merger"]),
            "effective_date": random.choice(_DAYS),
            "new_symbol": random.choice([*symbols, None]),
            "split_ratio": random.choice([None, -2, 0, 1, 2, 2, 3]),
        }
        for _ in range(50)
    ]
    return [
        row | {"action_id": action_id}
        for action_id, row in enumerate(actions + actions[:15])
    ]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    """Generate every input table with nulls, duplicates, ties, boundary values and unusual text."""
    random = Random(seed)
    tradebook = _generate_tradebook(random)
    short_term, long_term = _statements(random, tradebook)
    return {
        "tradebook": tradebook,
        "short_term_statement": short_term,
        "long_term_statement": long_term,
        "statement_revisions": _generate_revisions(random),
        "broker_files": _generate_broker_files(random),
        "accounts": _generate_accounts(random),
        "corporate_actions": _generate_corporate_actions(random),
        "period_reviews": [
            {
                "review_id": review_id,
                "account_id": random.randint(1, 45),
                "term": random.choice(TERMS),
                "symbol": random.choice(_PLAIN_SYMBOLS),
                "verdict": random.choice(["before", "after", "after", "Before", None]),
                "reviewed_on": random.choice([date(2025, 5, 31), date(2025, 6, 1)]),
            }
            for review_id in range(200)
        ],
        "instruments": [
            {
                "symbol": symbol,
                "asset_class": "share",
                "sector": random.choice([None, "energy"]),
            }
            for symbol in (*_PLAIN_SYMBOLS[:3], "X-BETA", "É")
        ],
        "closing_prices": [
            {
                "symbol": random.choice(_PLAIN_SYMBOLS[:3]),
                "price_date": random.choice(_DAYS),
                "close_price": _amount(random.choice([None, *_PRICES[:-1]])),
            }
            for _ in range(30)
        ],
        "tax_scenarios": [
            {"scenario_id": scenario_id, "scenario_name": "trial", "cutoff_date": day}
            | {"cutoff_inclusive": scenario_id % 2 == 0}
            | {rate: Decimal(random.randint(0, 3000)) / 10_000 for rate in RATE_NAMES}
            for scenario_id, day in enumerate(_DAYS[4:15])
        ],
    }
