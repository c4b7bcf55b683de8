WITH reported AS (FROM {uploaded_gains} ANTI JOIN {uploads_failing_check} USING (account_id))
FROM {period_report}
