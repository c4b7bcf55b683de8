-- The period report on the dated gains that the including statement supplies as reported.
WITH lines AS (
    SELECT account_id, date_group, type,
           count(*) AS trade_count,
           sum(sell_value)::DECIMAL(28, 4) AS total_sell_value,
           sum(realized_pnl)::DECIMAL(28, 4) AS total_realized_profit_and_loss,
           sum(greatest(realized_pnl, 0))::DECIMAL(28, 4) AS total_profit,
           sum(least(realized_pnl, 0))::DECIMAL(28, 4) AS total_loss
    FROM reported
    GROUP BY 1, 2, 3
), rates(term, side, rate, rate_percent) AS (
    VALUES ('short_term', 'Before', 0.15, '15.0%'), ('short_term', 'After', 0.20, '20.0%'),
           ('long_term', 'Before', 0.10, '10.0%'), ('long_term', 'After', 0.125, '12.5%')
)
SELECT lines.*,
       rate_percent,
       round(greatest(total_realized_profit_and_loss, 0) * rate, 2)::DECIMAL(28, 2)
           AS tax_calculated
FROM lines JOIN rates ON type = term AND starts_with(date_group, side)
