WITH rules AS (
    SELECT * REPLACE (DATE '2024-07-24' AS new_rates_from, '23-July-2024' AS cutoff_label)
    FROM {enacted_rules}
), sells AS (
    FROM {sell_values}
), stated AS (
    FROM {tagged_statements}
)
SELECT * EXCLUDE (rule_id) FROM {gains_under_rules}
