SELECT * EXCLUDE (file_id, line_no)
FROM {read_statement_files} SEMI JOIN {readable_uploads} USING (file_id)
