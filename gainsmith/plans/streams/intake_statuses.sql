WITH judged AS (
    SELECT account_id, count(*) AS file_count, max(uploaded_at) AS last_upload,
           CASE
               WHEN NOT list_has_all(list(file_kind), ['tradebook', 'short_term', 'long_term'])
                   THEN 'incomplete'
               WHEN account_id NOT IN (SELECT account_id FROM {readable_uploads}) THEN 'unreadable'
               WHEN account_id IN (FROM {uploads_failing_check}) THEN 'failed_check'
               ELSE 'published'
           END AS status
    FROM broker_files
    GROUP BY 1
), figures AS (
    SELECT account_id, sum(trade_count) AS published_rows, sum(tax_calculated) AS tax
    FROM {publish_gains_from_files}
    GROUP BY 1
)
SELECT judged.*,
       if(status = 'published', coalesce(published_rows, 0), NULL)::BIGINT AS gain_rows,
       if(status = 'published', coalesce(tax, 0), NULL)::DECIMAL(28, 2) AS total_tax
FROM judged LEFT JOIN figures USING (account_id)
