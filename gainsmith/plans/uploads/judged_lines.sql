-- The lines of files of a known kind, with the five needed fields as cells, and any defect.
WITH picked AS (
    SELECT *,
           if(file_kind = 'tradebook',
              ['symbol', 'trade_type', 'trade_date', 'quantity', 'price'],
              ['symbol', 'quantity', 'buy value', 'sell value', 'realized p&l']) AS needed
    FROM {split_lines}
    WHERE file_kind IN ('tradebook', 'short_term', 'long_term')
), celled AS (
    SELECT *,
           coalesce(list_sort([name FOR name IN header IF name IN needed]) = list_sort(needed),
                    false) AS good_header,
           [nullif(fields[list_position(header, name)], '') FOR name IN needed] AS cells
    FROM picked
)
SELECT file_id, line_no, account_id, file_kind, raw_line, header, cells,
       CASE
           WHEN line_no = 1 THEN if(good_header, NULL, 'bad_header')
           WHEN len(fields) IS DISTINCT FROM len(header) THEN 'bad_fields'
           WHEN file_kind = 'tradebook' AND cells[3] IS NOT NULL
                AND NOT (regexp_full_match(cells[3], '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND coalesce(year(try_cast(cells[3] AS DATE)) > 0, false))
               THEN 'bad_date'
           WHEN len([cell FOR cell IN cells[if(file_kind = 'tradebook', 4, 2):]
                     IF NOT regexp_full_match(cell, '-?[0-9]{1,14}([.][0-9]{1,4})?')]) > 0
               THEN 'bad_number'
       END AS reason
FROM celled
WHERE good_header OR line_no = 1
