WITH balances AS (
    SELECT DISTINCT account_id, symbol, trade_date,
           sum(if(trade_type = 'buy', quantity, -quantity)) OVER (
               PARTITION BY account_id, symbol ORDER BY trade_date) AS balance
    FROM {clean_trades}
)
SELECT account_id, symbol,
       min(trade_date) FILTER (balance < 0) AS first_negative_date,
       count(*) FILTER (balance < 0) AS negative_days,
       abs(min(balance))::DECIMAL(28, 4) AS missing_quantity,
       arg_max(balance, trade_date)::DECIMAL(28, 4) AS closing_balance
FROM balances
GROUP BY 1, 2
HAVING negative_days > 0
