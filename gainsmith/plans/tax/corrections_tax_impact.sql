WITH original AS (
    SELECT account_id, sum(tax_calculated) AS tax FROM {tax_by_period} GROUP BY 1
), rules AS (
    FROM {enacted_rules}
), sells AS (
    SELECT *, round(price::DECIMAL(19, 4) * quantity, 2) AS trade_value
    FROM {clean_trades}
    WHERE trade_type = 'sell'
), stated AS (
    FROM {merge_statement_revisions}
), reported AS (
    FROM {gains_under_rules}
), corrected AS (
    SELECT account_id, sum(tax_calculated) AS tax FROM {period_report} GROUP BY 1
)
SELECT account_id,
       coalesce(original.tax, 0)::DECIMAL(28, 2) AS tax_original,
       coalesce(corrected.tax, 0)::DECIMAL(28, 2) AS tax_corrected,
       (tax_corrected - tax_original)::DECIMAL(28, 2) AS tax_change
FROM original FULL JOIN corrected USING (account_id)
WHERE tax_change <> 0
