WITH winners AS (
    SELECT *, term AS type
    FROM statement_revisions
    WHERE symbol IS NOT NULL
      AND term IN ('short_term', 'long_term')
      AND change_kind IN ('upsert', 'delete')
    QUALIFY row_number() OVER (
        PARTITION BY account_id, term, symbol ORDER BY revised_at DESC, revision_id DESC) = 1
)
SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type, revision_id
FROM winners
WHERE change_kind = 'upsert'
UNION ALL
SELECT *, NULL FROM {tagged_statements} ANTI JOIN winners USING (account_id, type, symbol)
