WITH stated AS (
    SELECT account_id, symbol,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS stated_quantity,
           coalesce(sum(sell_value), 0)::DECIMAL(28, 4) AS stated_value
    FROM {tagged_statements}
    GROUP BY ALL
), traded AS (
    SELECT account_id, symbol,
           coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS traded_quantity,
           coalesce(sum(trade_value), 0)::DECIMAL(30, 2) AS traded_value
    FROM {sell_values}
    GROUP BY ALL
)
SELECT *,
       CASE
           WHEN traded.account_id IS NULL THEN 'statement_only'
           WHEN stated.account_id IS NULL THEN 'tradebook_only'
           WHEN stated_quantity <> traded_quantity THEN 'quantity_differs'
           WHEN round(stated_value, 2) <> traded_value THEN 'value_differs'
           ELSE 'agrees'
       END AS status
FROM stated FULL JOIN traded USING (account_id, symbol)
WHERE symbol IS NOT NULL
