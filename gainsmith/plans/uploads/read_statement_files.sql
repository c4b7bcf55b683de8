SELECT file_id, line_no, account_id,
       cells[1] AS symbol,
       try_cast(cells[2] AS DECIMAL(18, 4)) AS quantity,
       try_cast(cells[3] AS DECIMAL(18, 4)) AS buy_value,
       try_cast(cells[4] AS DECIMAL(18, 4)) AS sell_value,
       try_cast(cells[5] AS DECIMAL(18, 4)) AS realized_pnl,
       file_kind AS type
FROM {judged_lines}
WHERE file_kind <> 'tradebook' AND line_no > 1 AND reason IS NULL
