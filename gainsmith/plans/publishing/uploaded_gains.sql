WITH rules AS (
    FROM {enacted_rules}
), sells AS (
    SELECT account_id, replace(symbol, '-BE', '') AS symbol, trade_date,
           round(price::DECIMAL(19, 4) * quantity, 2) AS trade_value
    FROM {read_tradebook_files} SEMI JOIN {readable_uploads} USING (file_id)
    WHERE trade_type = 'sell'
), stated AS (
    FROM {uploaded_statements}
)
SELECT * EXCLUDE (rule_id, match_method) FROM {gains_under_rules}
