SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type,
       count(issued) AS expected_count,
       count(*) - count(issued) AS actual_count,
       if(expected_count > actual_count, 'missing', 'unexpected') AS side
FROM (
    SELECT *, true AS issued FROM {tagged_statements}
    UNION ALL BY NAME
    FROM {merge_statement_revisions}
)
GROUP BY 1, 2, 3, 4, 5, 6, 7
HAVING expected_count <> actual_count
