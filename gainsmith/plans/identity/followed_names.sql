-- The name reached from each traded symbol and day, and from each corporate action.
WITH RECURSIVE renames AS (
    FROM corporate_actions WHERE action_kind = 'rename' AND new_symbol IS NOT NULL
), starts AS (
    SELECT replace(symbol, '-BE', '') AS symbol, trade_date AS day FROM tradebook
    UNION
    SELECT symbol, effective_date FROM corporate_actions
), walk(symbol, day, name, since, steps) AS (
    SELECT symbol, day, symbol, day, 0 FROM starts
    UNION ALL
    SELECT w.symbol, w.day, r.new_symbol, r.effective_date, w.steps + 1
    FROM walk w JOIN renames r ON r.symbol = w.name AND r.effective_date > w.since
    QUALIFY row_number() OVER (
        PARTITION BY w.symbol, w.day ORDER BY r.effective_date, r.action_id) = 1
)
SELECT symbol, day, arg_max(name, steps) AS current_symbol, max(steps) AS hops
FROM walk
GROUP BY ALL
