SELECT file_id, line_no, account_id,
       cells[1] AS symbol,
       cells[2] AS trade_type,
       try_cast(cells[3] AS DATE) AS trade_date,
       try_cast(cells[4] AS DECIMAL(18, 4)) AS quantity,
       try_cast(cells[5] AS DECIMAL(18, 4)) AS price
FROM {judged_lines}
WHERE file_kind = 'tradebook' AND line_no > 1 AND reason IS NULL
