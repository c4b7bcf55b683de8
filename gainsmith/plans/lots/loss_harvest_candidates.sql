WITH gains AS (
    SELECT account_id, sum(realized_pnl) AS realized FROM {tagged_statements} GROUP BY 1
), losses AS (
    SELECT account_id, symbol, (-sum(unrealized_pnl))::DECIMAL(30, 2) AS open_loss
    FROM {open_lots_valuation}
    GROUP BY 1, 2
)
SELECT account_id, symbol,
       (row_number() OVER largest_first)::INTEGER AS place,
       open_loss,
       least(open_loss, realized + open_loss - sum(open_loss) OVER largest_first)::DECIMAL(32, 4)
           AS usable_loss
FROM losses JOIN gains USING (account_id)
WHERE realized > 0 AND open_loss > 0
WINDOW largest_first AS (PARTITION BY account_id ORDER BY open_loss DESC, symbol)
QUALIFY usable_loss > 0
