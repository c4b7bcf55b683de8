WITH expected AS (
    FROM {tagged_statements}
), actual AS (
    SELECT * EXCLUDE (trade_date, date_group, match_method) FROM {attribute_gains}
), sides AS (
    SELECT account_id, 'expected' AS side FROM expected
    UNION ALL
    SELECT account_id, 'actual' FROM actual
    UNION ALL
    SELECT account_id, 'missing' FROM (FROM expected EXCEPT ALL FROM actual)
    UNION ALL
    SELECT account_id, 'unexpected' FROM (FROM actual EXCEPT ALL FROM expected)
)
SELECT account_id,
       count(*) FILTER (side = 'expected') AS expected_rows,
       count(*) FILTER (side = 'actual') AS actual_rows,
       count(*) FILTER (side = 'missing') AS missing_rows,
       count(*) FILTER (side = 'unexpected') AS unexpected_rows,
       missing_rows + unexpected_rows = 0 AS passed
FROM sides
GROUP BY 1
