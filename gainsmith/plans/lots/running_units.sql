-- Each clean trade with the units bought, and the units that sells have taken, up to it.
WITH summed AS (
    SELECT *,
           row_number() OVER in_order AS step,
           sum(if(trade_type = 'buy', quantity, 0)) OVER in_order AS bought,
           sum(if(trade_type = 'sell', quantity, 0)) OVER in_order AS sold
    FROM {clean_trades}
    WINDOW in_order AS (
        PARTITION BY account_id, symbol ORDER BY trade_date, executed_at NULLS LAST, trade_id)
), covered AS (
    SELECT *,
           sold - greatest(
               max(sold - bought) OVER (PARTITION BY account_id, symbol ORDER BY step), 0) AS taken
    FROM summed
)
SELECT *, lag(taken, 1, 0) OVER (PARTITION BY account_id, symbol ORDER BY step) AS taken_before
FROM covered
