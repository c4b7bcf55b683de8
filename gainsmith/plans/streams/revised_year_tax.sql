WITH reported AS (SELECT *, 'Before' AS date_group FROM {merge_statement_revisions})
SELECT * EXCLUDE (date_group) FROM {period_report}
