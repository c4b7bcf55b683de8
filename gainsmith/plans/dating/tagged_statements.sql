SELECT *, 'short_term' AS type FROM short_term_statement
UNION ALL
SELECT *, 'long_term' FROM long_term_statement
