SELECT file_id, line_no, account_id, reason, raw_line
FROM {judged_lines}
WHERE reason IS NOT NULL
UNION ALL
SELECT file_id, 0, account_id,
       CASE
           WHEN file_kind NOT IN ('tradebook', 'short_term', 'long_term') THEN 'unknown_kind'
           WHEN coalesce(file_text, '') IN ('', chr(65279)) THEN 'empty_file'
       END AS reason,
       NULL
FROM broker_files
WHERE reason IS NOT NULL
