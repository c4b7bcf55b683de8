SELECT *,
       CASE
           WHEN symbol <> raw_symbol AND raw_symbol IN (SELECT symbol FROM instruments)
               THEN 'damaged'
           WHEN symbol NOT IN (SELECT symbol FROM instruments) THEN 'unknown'
           WHEN symbol <> raw_symbol THEN 'cleaned'
           ELSE 'unchanged'
       END AS status
FROM (
    SELECT t.symbol AS raw_symbol, replace(t.symbol, '-BE', '') AS symbol,
           count(*) AS row_count, count(DISTINCT account_id) AS account_count
    FROM tradebook t
    WHERE t.symbol IS NOT NULL
    GROUP BY 1, 2
)
