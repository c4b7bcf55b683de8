WITH reported AS (FROM {fifo_lot_gains} WHERE type <> 'uncovered')
SELECT account_id, date_group, type,
       trade_count AS lot_count,
       total_sell_value::DECIMAL(30, 2) AS total_sell_value,
       total_realized_profit_and_loss::DECIMAL(30, 2) AS net,
       tax_calculated
FROM {period_report}
