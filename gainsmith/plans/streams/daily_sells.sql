SELECT symbol, executed_at::DATE AS sell_day,
       count(*) AS sell_count,
       coalesce(sum(quantity), 0)::DECIMAL(28, 4) AS total_quantity,
       coalesce(sum(trade_value), 0)::DECIMAL(30, 2) AS total_trade_value
FROM (
    FROM {sell_values}
    WHERE received_at BETWEEN executed_at AND executed_at + INTERVAL 24 HOUR
    QUALIFY row_number() OVER (PARTITION BY trade_id ORDER BY received_at) = 1
)
GROUP BY 1, 2
