WITH strict_taxes AS (
    SELECT account_id, sum(tax_calculated) AS tax FROM {tax_by_period} GROUP BY 1
), inclusive_taxes AS (
    WITH reported AS (FROM {staged_gains_inclusive_cutoff})
    SELECT account_id, sum(tax_calculated) AS tax FROM {period_report} GROUP BY 1
), sellers AS (
    SELECT account_id, count(*) AS cutoff_day_sells
    FROM tradebook
    WHERE trade_type = 'sell' AND trade_date = DATE '2024-07-23'
    GROUP BY 1
)
SELECT sellers.*,
       coalesce(s.tax, 0)::DECIMAL(28, 2) AS tax_strict,
       coalesce(i.tax, 0)::DECIMAL(28, 2) AS tax_inclusive,
       (tax_inclusive - tax_strict)::DECIMAL(28, 2) AS tax_difference
FROM sellers
LEFT JOIN strict_taxes s USING (account_id)
LEFT JOIN inclusive_taxes i USING (account_id)
