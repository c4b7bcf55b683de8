SELECT 1 AS rule_id, DATE '2024-07-23' AS new_rates_from, false AS half_even,
       '2024-07-23' AS cutoff_label
