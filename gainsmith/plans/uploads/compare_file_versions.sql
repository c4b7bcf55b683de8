WITH pairs AS (
    SELECT file_id,
           lag(file_id) OVER (PARTITION BY account_id, file_kind ORDER BY uploaded_at, file_id)
               AS previous_file_id,
           account_id, file_kind
    FROM broker_files
    QUALIFY previous_file_id IS NOT NULL
), contents AS (
    SELECT * EXCLUDE (line_no)
    FROM (FROM {read_tradebook_files} UNION ALL BY NAME FROM {read_statement_files})
), earlier AS (
    SELECT c.* REPLACE (p.file_id AS file_id)
    FROM pairs p JOIN contents c ON c.file_id = p.previous_file_id
), missing AS (
    FROM earlier EXCEPT ALL FROM contents
), unexpected AS (
    FROM contents EXCEPT ALL FROM earlier
), headers AS (
    SELECT file_id, list_sort(list_distinct(header)) AS names FROM {split_lines} WHERE line_no = 1
), spoilt AS (
    SELECT file_id FROM {quarantine_file_lines}
), compared AS (
    SELECT p.*,
           p.file_id IN (FROM spoilt) OR p.previous_file_id IN (FROM spoilt) AS unreadable,
           (SELECT names FROM headers h WHERE h.file_id = p.file_id)
               <> (SELECT names FROM headers h WHERE h.file_id = p.previous_file_id) AS renamed,
           (SELECT count(*) FROM earlier e WHERE e.file_id = p.file_id)
               <> (SELECT count(*) FROM contents c WHERE c.file_id = p.file_id) AS resized,
           (SELECT count(*) FROM missing m WHERE m.file_id = p.file_id) AS lost,
           (SELECT count(*) FROM unexpected u WHERE u.file_id = p.file_id) AS gained
    FROM pairs p
)
SELECT file_id, previous_file_id, account_id, file_kind,
       CASE
           WHEN unreadable THEN 'unreadable'
           WHEN renamed THEN 'column_mismatch'
           WHEN resized THEN 'row_count_mismatch'
           WHEN lost + gained > 0 THEN 'value_mismatch'
           ELSE 'equal'
       END AS verdict,
       if(unreadable, NULL, lost) AS missing_rows,
       if(unreadable, NULL, gained) AS unexpected_rows
FROM compared
