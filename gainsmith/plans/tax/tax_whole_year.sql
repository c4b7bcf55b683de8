WITH reported AS (SELECT * REPLACE ('Before' AS date_group) FROM {attribute_gains})
SELECT * EXCLUDE (date_group) FROM {period_report}
