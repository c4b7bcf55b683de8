WITH nets AS (
    SELECT account_id, symbol, sum(realized_pnl)::DECIMAL(28, 4) AS net,
           if(net > 0, 'gain', 'loss') AS side
    FROM {tagged_statements}
    WHERE symbol IS NOT NULL
    GROUP BY 1, 2
    HAVING net <> 0
)
SELECT account_id, side,
       (row_number() OVER (PARTITION BY account_id, side ORDER BY abs(net) DESC, symbol))::INTEGER
           AS place,
       symbol, net,
       net::DOUBLE / (sum(net) OVER (PARTITION BY account_id, side))::DOUBLE AS side_share
FROM nets
QUALIFY place <= 3
