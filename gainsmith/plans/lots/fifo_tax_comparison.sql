SELECT account_id, date_group, type,
       coalesce(m.total_realized_profit_and_loss, 0)::DECIMAL(28, 4) AS matched_net,
       coalesce(m.tax_calculated, 0)::DECIMAL(28, 2) AS matched_tax,
       coalesce(l.net, 0)::DECIMAL(30, 2) AS lot_net,
       coalesce(l.tax_calculated, 0)::DECIMAL(28, 2) AS lot_tax,
       (lot_tax - matched_tax)::DECIMAL(28, 2) AS tax_difference
FROM {tax_by_period} m FULL JOIN {lot_tax} l USING (account_id, date_group, type)
