WITH RECURSIVE trades AS (
    SELECT *, taken - taken_before AS covered,
           if(covered > 0, covered::DOUBLE / (bought - taken_before)::DOUBLE, 0) AS fraction
    FROM {running_units}
), walk(account_id, symbol, step, cost, removed) AS (
    SELECT DISTINCT account_id, symbol, 0::BIGINT, 0::DOUBLE, 0::DOUBLE FROM trades
    UNION ALL
    SELECT t.account_id, t.symbol, t.step,
           if(trade_type = 'buy', cost + price::DOUBLE * quantity, cost * (1 - fraction)),
           cost * fraction
    FROM walk w
    JOIN trades t ON t.account_id = w.account_id AND t.symbol = w.symbol AND t.step = w.step + 1
)
SELECT account_id, symbol,
       if(trade_date < DATE '2024-07-23', 'Before 2024-07-23', 'After 2024-07-23') AS date_group,
       sum(covered)::DECIMAL(28, 4) AS quantity,
       sum(round(covered * price, 2))::DECIMAL(30, 2) AS sell_value,
       sum(removed) AS buy_value
FROM trades JOIN walk USING (account_id, symbol, step)
WHERE covered > 0
GROUP BY 1, 2, 3
