-- The matching under other rules or on other inputs. The including statement supplies
--   rules (rule_id, new_rates_from, half_even, cutoff_label),
--   sells (account_id, symbol, trade_date, trade_value) and stated (tagged statement rows).
WITH buckets AS (
    SELECT rule_id, account_id, symbol, max(trade_date) AS day, sum(trade_value) AS value
    FROM rules, sells
    GROUP BY rule_id, account_id, symbol, coalesce(trade_date < new_rates_from, false)
), totals AS (
    SELECT rule_id, account_id, symbol, min(day) AS past_day, max(day) AS last_day,
           sum(value) AS value
    FROM buckets
    GROUP BY ALL
), ruled AS (
    SELECT rule_id, half_even, stated.* FROM rules, stated
), leftovers AS (
    SELECT s.*
    FROM ruled s
    ANTI JOIN buckets b
      ON s.rule_id = b.rule_id AND s.account_id = b.account_id AND s.symbol = b.symbol
     AND s.sell_value = b.value
    WHERE s.type = 'short_term'
), residuals AS (
    SELECT rule_id, account_id, symbol, last_day, value - coalesce(sell_value, 0) AS value
    FROM totals LEFT JOIN leftovers USING (rule_id, account_id, symbol)
), dated AS (
    SELECT s.*, day AS trade_date, 'exact' AS method
    FROM ruled s JOIN buckets USING (rule_id, account_id, symbol)
    WHERE type = 'short_term' AND sell_value = value AND day IS NOT NULL
    UNION ALL
    SELECT s.*, past_day, 'fallback'
    FROM leftovers s LEFT JOIN totals USING (rule_id, account_id, symbol)
    UNION ALL
    SELECT s.*, last_day, 'residual'
    FROM ruled s
    LEFT JOIN residuals r
      ON s.rule_id = r.rule_id AND s.account_id = r.account_id AND s.symbol = r.symbol
     AND if(half_even,
            round_even(sell_value, 2) = round_even(value, 2),
            round(sell_value, 2) = round(value, 2))
    WHERE type = 'long_term'
)
SELECT rule_id, account_id, symbol, quantity, buy_value, sell_value, realized_pnl, trade_date,
       if(trade_date < new_rates_from, 'Before ', 'After ') || cutoff_label AS date_group,
       type,
       if(trade_date IS NULL, 'unmatched', method) AS match_method
FROM dated JOIN rules USING (rule_id)
