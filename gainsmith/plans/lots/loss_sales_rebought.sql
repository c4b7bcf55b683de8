WITH losses AS (
    SELECT sell_trade_id, account_id, symbol, sell_date,
           sum(realized_pnl)::DECIMAL(30, 2) AS realized_pnl
    FROM {fifo_lot_gains}
    GROUP BY ALL
)
SELECT losses.*,
       min(trade_date) AS first_rebuy_date,
       count(*) AS rebuy_count,
       sum(quantity)::DECIMAL(28, 4) AS rebuy_quantity
FROM losses JOIN {clean_trades} USING (account_id, symbol)
WHERE realized_pnl < 0 AND trade_type = 'buy' AND trade_date - sell_date BETWEEN 1 AND 30
GROUP BY ALL
