"""Synthetic data for one investor's tax year, small enough to verify by hand."""

from tests.made_up import stated, make_trade

TRADES = [
    make_trade("EXA", "buy", "2024-04-02", 5, 90),
    make_trade("EXA", "sell", "2024-05-10", 2, 100),
    make_trade("EXA-BE", "sell", "2024-06-20", 3, 110),
    make_trade("EDGE", "sell", "2024-07-23", 1, 500),
    make_trade("SPLIT", "sell", "2024-05-01", 1, 100),
    make_trade("SPLIT", "sell", "2024-07-01", 1, 120),
    make_trade("SPLIT", "sell", "2024-09-02", 1, 200),
    make_trade("MIX", "sell", "2024-06-03", 4, 50),
    make_trade("MIX", "sell", "2024-11-05", 6, 60),
    make_trade("OLD", "sell", "2024-04-15", 10, 70),
    make_trade("FRAC", "sell", "2024-04-03", 10, "99.99"),
    make_trade("TRAP", "sell", "2024-05-06", 2, 150),
    make_trade("TRAP", "sell", "2024-10-07", 1, 170),
    make_trade("A&B", "sell", "2025-01-06", 2, 40),
    make_trade("ONLY", "sell", "2024-08-01", 1, 10),
]
SHORT_TERM_ROWS = [
    stated("EXA", 5, 450, 530),
    stated("EDGE", 1, 650, 500),
    stated("SPLIT", 3, 300, 420),
    stated("MIX", 3, 120, 150),
    stated("FRAC", "7.125", 700, "712.4288"),
    stated("TRAP", 1, 160, 170),
    stated("GHOST", 1, 100, 90),
    stated("A&B", 2, 60, 80),
]
LONG_TERM_ROWS = [
    stated("MIX", 7, 210, 410),
    stated("OLD", 10, 400, 700),
    stated("FRAC", "2.875", 290, "287.4712"),
    stated("TRAP", 2, 200, 300),
]


def write_exports(folder) -> list[str]:
    """Write the three input files in broker format: no account column, tab-delimited statements."""
    paths = [folder / name for name in ("trades.csv", "short.csv", "long.csv")]
    trade_lines = [
        "{trade_date},{symbol},X1,{trade_type},{price},{quantity}".format(**row)
        for row in TRADES
    ]
    paths[0].write_text(
        "\n".join(["Trade_Date,SYMBOL,venue,trade_type,price,quantity", *trade_lines])
    )
    header = "Symbol\tQuantity\tBuy Value\tSell Value\tRealized P&L"
    for path, rows in zip(paths[1:], (SHORT_TERM_ROWS, LONG_TERM_ROWS)):
        lines = [
            "{symbol}\t{quantity}\t{buy_value}\t{sell_value}\t{realized_pnl}".format(
                **row
            )
            for row in rows
        ]
        path.write_text("\n".join([header, *lines]))
    return [str(path) for path in paths]


def build_input_args(paths) -> list[str]:
    """Return the command-line options for the three input file paths."""
    return [
        f"{option}={path}"
        for option, path in zip(("--tradebook", "--short-term", "--long-term"), paths)
    ]
