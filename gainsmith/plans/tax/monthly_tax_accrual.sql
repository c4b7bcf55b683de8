WITH gains AS (
    SELECT *, date_trunc('month', coalesce(trade_date, DATE '2025-03-01'))::DATE AS month_start
    FROM {attribute_gains}
), months AS (
    SELECT account_id, month_start, coalesce(sum(realized_pnl), 0)::DECIMAL(28, 4) AS month_pnl
    FROM gains
    GROUP BY ALL
), reported AS (
    -- Each month is reported as if it were an account holding all rows up to that month.
    SELECT g.* REPLACE (m AS account_id)
    FROM months m JOIN gains g ON g.account_id = m.account_id AND g.month_start <= m.month_start
), accrued AS (
    SELECT unnest(month), tax_to_date
    FROM (
        SELECT account_id AS month, sum(tax_calculated)::DECIMAL(28, 2) AS tax_to_date
        FROM {period_report}
        GROUP BY 1
    )
)
SELECT *,
       (tax_to_date - lag(tax_to_date, 1, 0) OVER (PARTITION BY account_id ORDER BY month_start)
       )::DECIMAL(28, 2) AS tax_change
FROM accrued
