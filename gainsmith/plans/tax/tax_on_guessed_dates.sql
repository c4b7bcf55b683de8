WITH gains AS (
    SELECT *, match_method IN ('fallback', 'unmatched') AS guessed FROM {attribute_gains}
), as_dated AS (
    WITH reported AS (FROM gains)
    SELECT account_id, sum(tax_calculated) AS tax FROM {period_report} GROUP BY 1
), if_before AS (
    WITH reported AS (SELECT * REPLACE (
        if(guessed, 'Before 2024-07-23', date_group) AS date_group) FROM gains)
    SELECT account_id, sum(tax_calculated) AS tax FROM {period_report} GROUP BY 1
), if_after AS (
    WITH reported AS (SELECT * REPLACE (
        if(guessed, 'After 2024-07-23', date_group) AS date_group) FROM gains)
    SELECT account_id, sum(tax_calculated) AS tax FROM {period_report} GROUP BY 1
), guesses AS (
    SELECT account_id, count(*) AS guessed_rows,
           coalesce(sum(realized_pnl), 0)::DECIMAL(28, 4) AS guessed_pnl
    FROM gains
    WHERE guessed
    GROUP BY 1
)
SELECT guesses.*,
       as_dated.tax::DECIMAL(28, 2) AS tax_reported,
       if_before.tax::DECIMAL(28, 2) AS tax_if_before,
       if_after.tax::DECIMAL(28, 2) AS tax_if_after
FROM guesses
JOIN as_dated USING (account_id)
JOIN if_before USING (account_id)
JOIN if_after USING (account_id)
