WITH rules AS (
    SELECT scenario_id AS rule_id, cutoff_date + cutoff_inclusive::INTEGER AS new_rates_from,
           false AS half_even, '' AS cutoff_label
    FROM tax_scenarios
), sells AS (
    FROM {sell_values}
), stated AS (
    FROM {tagged_statements}
), nets AS (
    SELECT rule_id AS scenario_id, account_id, lower(trim(date_group)) AS tax_period, type,
           count(*) AS gain_rows, coalesce(sum(realized_pnl), 0)::DECIMAL(28, 4) AS net
    FROM {gains_under_rules}
    GROUP BY ALL
), rated AS (
    SELECT *,
           if(type = 'short_term',
              if(tax_period = 'before', short_rate_before, short_rate_after),
              if(tax_period = 'before', long_rate_before, long_rate_after)) AS rate
    FROM nets JOIN tax_scenarios USING (scenario_id)
)
SELECT scenario_id, tax_period, type,
       sum(gain_rows)::BIGINT AS row_count,
       count(DISTINCT account_id) AS account_count,
       sum(net)::DECIMAL(28, 4) AS total_net,
       sum(round(greatest(net, 0) * rate, 2))::DECIMAL(28, 2) AS total_tax
FROM rated
GROUP BY ALL
