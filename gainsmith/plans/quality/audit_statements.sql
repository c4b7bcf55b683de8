WITH tested AS (
    SELECT account_id, type, symbol,
           [
               if(symbol IS NULL OR quantity IS NULL OR buy_value IS NULL OR sell_value IS NULL
                  OR realized_pnl IS NULL, 'missing_value', NULL),
               if(sell_value::DECIMAL(19, 4) - buy_value <> realized_pnl, 'pnl_mismatch', NULL),
               if(quantity <= 0 OR buy_value <= 0 OR sell_value <= 0, 'not_positive', NULL),
               if(count(symbol) OVER (PARTITION BY account_id, type, symbol) > 1,
                  'repeated_symbol', NULL),
               if(symbol IS NOT NULL AND asset_class IS NULL, 'unknown_symbol', NULL)
           ] AS issues
    FROM {tagged_statements} LEFT JOIN instruments USING (symbol)
)
SELECT account_id, type, symbol, issue, count(*) AS row_count
FROM (SELECT *, unnest(issues) AS issue FROM tested)
WHERE issue IS NOT NULL
GROUP BY ALL
