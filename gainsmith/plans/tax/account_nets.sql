SELECT account_id,
       sum(if(is_short AND is_before, net, 0))::DECIMAL(28, 4) AS short_net_before,
       sum(if(is_short AND NOT is_before, net, 0))::DECIMAL(28, 4) AS short_net_after,
       sum(if(NOT is_short AND is_before, net, 0))::DECIMAL(28, 4) AS long_net_before,
       sum(if(NOT is_short AND NOT is_before, net, 0))::DECIMAL(28, 4) AS long_net_after,
       coalesce(sum(total_sell_value), 0)::DECIMAL(28, 4) AS total_sell_value,
       sum(tax_calculated)::DECIMAL(28, 2) AS period_tax
FROM (
    SELECT *, coalesce(total_realized_profit_and_loss, 0) AS net,
           type = 'short_term' AS is_short, date_group LIKE 'Before%' AS is_before
    FROM {tax_by_period}
)
GROUP BY 1
