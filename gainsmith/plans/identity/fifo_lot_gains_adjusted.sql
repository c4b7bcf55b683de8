-- The restated trades stand in for the tradebook. Their symbols are written in hexadecimal there,
-- so that cleaning them again deletes no series marker from a new name.
WITH restated AS (
    SELECT *, (price::DECIMAL(28, 4) * 10000)::HUGEINT AS whole_price
    FROM {adjust_trades_for_splits} NATURAL JOIN {clean_trades}
), lots AS (
    WITH tradebook AS (
        SELECT trade_id, account_id, hex(current_symbol) AS symbol, trade_type, trade_date,
               adjusted_quantity AS quantity, price, executed_at, 0 AS received_at
        FROM restated
    )
    SELECT *, (quantity::DECIMAL(28, 4) * 10000)::HUGEINT AS units FROM {fifo_lot_gains}
), valued AS (
    SELECT lots.*, s.current_symbol,
           (units * b.whole_price // b.split_factor + 500000) // 1000000 AS cents_paid,
           (units * s.whole_price // s.split_factor + 500000) // 1000000 AS cents_received
    FROM lots
    JOIN restated s ON s.trade_id = sell_trade_id
    LEFT JOIN restated b ON b.trade_id = buy_trade_id
)
SELECT sell_trade_id, buy_trade_id, account_id, current_symbol AS symbol, buy_date, sell_date,
       quantity,
       (cents_paid::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2) AS buy_value,
       (cents_received::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2) AS sell_value,
       ((cents_received - cents_paid)::DECIMAL(28, 0) * 0.01)::DECIMAL(30, 2) AS realized_pnl,
       type, date_group
FROM valued
