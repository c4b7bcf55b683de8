WITH cells AS (
    SELECT file_id, line_no, generate_subscripts(fields, 1)::INTEGER AS column_no,
           unnest(header) AS column_name, unnest(fields) AS field
    FROM {split_lines}
    WHERE len(fields) = len(header)
), tested AS (
    SELECT *, line_no > 1 AND field <> '' AS is_value,
           regexp_full_match(field, '-?[0-9]+') AS is_whole
    FROM cells
)
SELECT file_id, column_no, column_name,
       CASE
           WHEN bool_and(is_whole AND try_cast(field AS INTEGER) IS NOT NULL) FILTER (is_value)
               THEN 'int'
           WHEN bool_and(is_whole AND try_cast(field AS BIGINT) IS NOT NULL) FILTER (is_value)
               THEN 'bigint'
           WHEN bool_and(regexp_full_match(field, '-?[0-9]+([.][0-9]+)?')) FILTER (is_value)
               THEN 'double'
           WHEN bool_and(regexp_full_match(field, '[0-9]{4}-[0-9]{2}-[0-9]{2}')
                         AND coalesce(year(try_cast(field AS DATE)) > 0, false)) FILTER (is_value)
               THEN 'date'
           ELSE 'string'
       END AS inferred_type,
       count(*) FILTER (is_value) AS value_count,
       count(*) FILTER (line_no > 1 AND field = '') AS null_count
FROM tested
GROUP BY 1, 2, 3
