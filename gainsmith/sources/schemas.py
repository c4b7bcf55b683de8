"""Input table schemas, defined as mappings from column name to data type."""

from collections.abc import Mapping

from gainsmith.functions.money import AMOUNT_TYPE

Columns = Mapping[str, str]

POSITION_KEYS = ("account_id", "symbol")
STATEMENT_AMOUNTS = ("quantity", "buy_value", "sell_value", "realized_pnl")

# Statement column headers used in broker exports and investor-facing files.
STATEMENT_HEADERS = {
    "symbol": "Symbol",
    "quantity": "Quantity",
    "buy_value": "Buy Value",
    "sell_value": "Sell Value",
    "realized_pnl": "Realized P&L",
}

STATEMENT_SCHEMA = {
    "account_id": "bigint",
    "symbol": "string",
    **dict.fromkeys(STATEMENT_AMOUNTS, AMOUNT_TYPE),
}
DATED_GAINS_SCHEMA = {
    **STATEMENT_SCHEMA,
    "trade_date": "date",
    "date_group": "string",
    "type": "string",
}

# Subset of tradebook columns required for sale date attribution.
TRADES_SCHEMA = {
    "account_id": "bigint",
    "symbol": "string",
    "trade_type": "string",
    "trade_date": "date",
    "quantity": AMOUNT_TYPE,
    "price": AMOUNT_TYPE,
}

TABLE_SCHEMAS: dict[str, Columns] = {
    "tradebook": {
        "trade_id": "bigint",
        **TRADES_SCHEMA,
        "order_id": "bigint",
        "executed_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
    },
    "short_term_statement": STATEMENT_SCHEMA,
    "long_term_statement": STATEMENT_SCHEMA,
    "statement_revisions": {
        "revision_id": "bigint",
        "account_id": "bigint",
        "term": "string",
        "symbol": "string",
        "change_kind": "string",
        **dict.fromkeys(STATEMENT_AMOUNTS, AMOUNT_TYPE),
        "revised_at": "timestamp_ntz",
        "received_at": "timestamp_ntz",
        "remarks": "string",
    },
    "broker_files": {
        "file_id": "bigint",
        "account_id": "bigint",
        "file_kind": "string",
        "uploaded_at": "timestamp_ntz",
        "file_text": "string",
    },
    "accounts": {
        "account_id": "bigint",
        "tax_ref": "string",
        "previous_account_id": "bigint",
        "segment": "string",
        "branch": "string",
    },
    "period_reviews": {
        "review_id": "bigint",
        "account_id": "bigint",
        "term": "string",
        "symbol": "string",
        "verdict": "string",
        "reviewed_on": "date",
    },
    "instruments": {"symbol": "string", "asset_class": "string", "sector": "string"},
    "corporate_actions": {
        "action_id": "bigint",
        "symbol": "string",
        "action_kind": "string",
        "effective_date": "date",
        "new_symbol": "string",
        "split_ratio": "int",
    },
    "closing_prices": {
        "symbol": "string",
        "price_date": "date",
        "close_price": AMOUNT_TYPE,
    },
    "tax_scenarios": {
        "scenario_id": "bigint",
        "scenario_name": "string",
        "cutoff_date": "date",
        "cutoff_inclusive": "boolean",
        "short_rate_before": "decimal(5,4)",
        "short_rate_after": "decimal(5,4)",
        "long_rate_before": "decimal(5,4)",
        "long_rate_after": "decimal(5,4)",
    },
}


def to_ddl(schema: Columns) -> str:
    """Convert a schema mapping to the DDL string accepted by Spark readers."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())
