SELECT account_id, date_group,
       coalesce(total_realized_profit_and_loss, 0)::DECIMAL(28, 4) AS net,
       greatest(net - if(date_group LIKE 'Before%', 100000, 125000), 0)::DECIMAL(28, 4) AS taxable,
       round(taxable * if(date_group LIKE 'Before%', 0.10, 0.125), 2)::DECIMAL(28, 2) AS tax_due,
       (tax_calculated - tax_due)::DECIMAL(28, 2) AS tax_saved
FROM {tax_by_period}
WHERE type = 'long_term'
