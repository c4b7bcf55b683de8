WITH rules AS (
    SELECT * REPLACE (true AS half_even) FROM {enacted_rules}
), sells AS (
    SELECT * REPLACE (coalesce(exact_value, 0) AS trade_value) FROM {sell_values}
), stated AS (
    FROM {tagged_statements}
)
SELECT * EXCLUDE (rule_id, match_method) REPLACE (
    if(type = 'long_term', round_even(sell_value, 2), sell_value)::DECIMAL(18, 4) AS sell_value)
FROM {gains_under_rules}
