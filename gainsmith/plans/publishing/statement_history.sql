WITH usable AS (
    SELECT DISTINCT ON (revision_id) *, term AS type
    FROM statement_revisions
    WHERE symbol IS NOT NULL
      AND term IN ('short_term', 'long_term')
      AND change_kind IN ('upsert', 'delete')
)
SELECT account_id, symbol, quantity, buy_value, sell_value, realized_pnl, type, revision_id,
       revised_at AS valid_from,
       lead(revised_at) OVER (
           PARTITION BY account_id, type, symbol ORDER BY revised_at, revision_id) AS valid_to
FROM usable
QUALIFY change_kind = 'upsert' AND valid_to IS DISTINCT FROM valid_from
UNION ALL
SELECT *, NULL, NULL, (
    SELECT min(revised_at)
    FROM usable u
    WHERE u.account_id = s.account_id AND u.type = s.type AND u.symbol = s.symbol)
FROM {tagged_statements} s
