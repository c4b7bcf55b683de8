WITH reported AS (FROM {attribute_gains})
FROM {period_report}
