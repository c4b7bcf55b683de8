-- Every first line and every other non-empty line with its fields, null if wrongly quoted.
WITH texts AS (
    SELECT file_id, account_id, file_kind,
           if(file_kind = 'tradebook', ',', chr(9)) AS separator,
           '("(?:[^"]|"")*"|[^"' || separator || ']*)' || separator AS field_pattern,
           string_split(
               replace(if(starts_with(file_text, chr(65279)), file_text[2:], file_text),
                       chr(13) || chr(10), chr(10)),
               chr(10)) AS lines
    FROM broker_files
), numbered AS (
    SELECT * EXCLUDE (lines), unnest(lines) AS raw_line,
           generate_subscripts(lines, 1)::INTEGER AS line_no
    FROM texts
    WHERE lines <> ['']
), split AS (
    SELECT file_id, account_id, file_kind, line_no, raw_line,
           if(raw_line <> ''
              AND regexp_full_match(raw_line || separator, '(?:' || field_pattern || ')+'),
              [if(field LIKE '"%', replace(field[2:-2], '""', '"'), field)
               FOR field IN regexp_extract_all(raw_line || separator, field_pattern, 1)],
              NULL) AS fields
    FROM numbered
    WHERE line_no = 1 OR raw_line <> ''
), headers AS (
    SELECT file_id,
           [translate(name, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')
            FOR name IN fields] AS header
    FROM split
    WHERE line_no = 1
)
FROM split JOIN headers USING (file_id)
