WITH stated AS (
    SELECT account_id, symbol, type,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS stated_quantity,
           coalesce(sum(buy_value), 0)::DECIMAL(28, 4) AS stated_cost
    FROM {tagged_statements}
    WHERE symbol IS NOT NULL
    GROUP BY ALL
), sold AS (
    SELECT account_id, symbol, type,
           sum(quantity)::DECIMAL(28, 4) AS lot_quantity,
           sum(buy_value)::DECIMAL(30, 2) AS lot_cost
    FROM {fifo_lot_gains}
    WHERE type <> 'uncovered' AND sell_date BETWEEN '2024-04-01' AND '2025-03-31'
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN sold.account_id IS NULL THEN 'statement_only'
           WHEN stated.account_id IS NULL THEN 'lots_only'
           WHEN stated_quantity <> lot_quantity THEN 'quantity_differs'
           WHEN abs(stated_cost - lot_cost) > 1 THEN 'cost_differs'
       END AS finding
FROM stated FULL JOIN sold USING (account_id, symbol, type)
WHERE finding IS NOT NULL
