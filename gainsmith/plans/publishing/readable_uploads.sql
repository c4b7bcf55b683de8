-- The current files of the accounts that have all three, none of them with a defect.
SELECT file_id, account_id
FROM (
    FROM broker_files
    WHERE file_kind IN ('tradebook', 'short_term', 'long_term')
    QUALIFY row_number() OVER (
        PARTITION BY account_id, file_kind ORDER BY uploaded_at DESC, file_id DESC) = 1
)
ANTI JOIN {quarantine_file_lines} USING (file_id)
QUALIFY count(*) OVER (PARTITION BY account_id) = 3
