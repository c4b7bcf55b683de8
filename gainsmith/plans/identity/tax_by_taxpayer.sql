WITH owned AS (
    SELECT r.*, coalesce(taxpayer_id, account_id) AS taxpayer
    FROM {tax_by_period} r LEFT JOIN {link_taxpayer_accounts} USING (account_id)
), reported AS (
    SELECT taxpayer AS account_id, date_group, type, total_sell_value AS sell_value,
           coalesce(total_realized_profit_and_loss, 0) AS realized_pnl
    FROM owned
), separate AS (
    SELECT taxpayer AS account_id, date_group, type,
           sum(tax_calculated)::DECIMAL(28, 2) AS tax_separate
    FROM owned
    GROUP BY ALL
)
SELECT account_id AS taxpayer_id, date_group, type, trade_count AS account_count,
       total_realized_profit_and_loss AS net, tax_calculated, tax_separate
FROM {period_report} JOIN separate USING (account_id, date_group, type)
