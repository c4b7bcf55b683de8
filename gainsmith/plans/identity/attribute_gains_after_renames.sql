WITH rules AS (
    FROM {enacted_rules}
), sells AS (
    SELECT s.* REPLACE (coalesce(current_symbol, s.symbol) AS symbol)
    FROM {sell_values} s LEFT JOIN {followed_names} n ON n.symbol = s.symbol AND day = trade_date
), stated AS (
    FROM {tagged_statements}
)
SELECT * EXCLUDE (rule_id) FROM {gains_under_rules}
