SELECT (row_number() OVER canonical)::INTEGER AS row_no, *
FROM {attribute_gains}
WINDOW canonical AS (
    ORDER BY symbol NULLS FIRST, quantity NULLS FIRST, buy_value NULLS FIRST,
             sell_value NULLS FIRST, realized_pnl NULLS FIRST, type, account_id,
             trade_date NULLS FIRST, date_group, match_method
)
QUALIFY row_no <= 100
