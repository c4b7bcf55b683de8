SELECT g.account_id, g.symbol, type, sell_value, realized_pnl,
       CASE
           WHEN g.symbol IS NULL THEN 'no_symbol'
           WHEN t.account_id IS NULL THEN 'no_sells'
           WHEN t.last_trade_date IS NULL THEN 'undated_sells'
           WHEN sell_value IS NULL OR t.total_trade_value IS NULL THEN 'no_value'
           WHEN EXISTS (FROM {short_term_exact_matches} e
                        WHERE e.account_id = g.account_id AND e.symbol = g.symbol)
               THEN 'exact_not_subtracted'
           ELSE 'value_differs'
       END AS reason,
       (SELECT min(abs(g.sell_value - r.total_trade_value))
        FROM {residual_totals} r
        WHERE g.type = 'long_term' AND r.account_id = g.account_id AND r.symbol = g.symbol
       )::DECIMAL(32, 4) AS nearest_gap
FROM {attribute_gains} g
LEFT JOIN {symbol_totals} t ON t.account_id = g.account_id AND t.symbol = g.symbol
WHERE match_method = 'unmatched'
