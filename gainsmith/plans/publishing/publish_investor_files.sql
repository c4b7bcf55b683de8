SELECT account_id || '.csv' AS file_name, * EXCLUDE (account_id)
FROM {uploaded_gains} ANTI JOIN {uploads_failing_check} USING (account_id)
