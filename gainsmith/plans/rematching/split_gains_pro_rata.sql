-- Whole numbers of cents and ten-thousandths keep the division exact.
WITH sold AS (
    SELECT account_id, symbol,
           (sum(total_trade_value) FILTER (date_group LIKE 'Before%') * 100)::HUGEINT AS early,
           (sum(total_trade_value) FILTER (date_group LIKE 'After%') * 100)::HUGEINT AS late
    FROM {period_buckets}
    GROUP BY ALL
), scaled AS (
    SELECT *, coalesce(early > 0 AND late > 0, false) AS was_split,
           [(amount::DECIMAL(28, 4) * 10000)::HUGEINT
            FOR amount IN [quantity, buy_value, sell_value, realized_pnl]] AS whole
    FROM {tagged_statements} LEFT JOIN sold USING (account_id, symbol)
), shared AS (
    SELECT *,
           [sign(n) * ((2 * abs(n) * early + early + late) // (2 * (early + late))) FOR n IN whole]
               AS share
    FROM scaled
    WHERE was_split
), pieces AS (
    SELECT account_id, symbol, type, was_split, whole AS piece, early > 0 AS is_before
    FROM scaled
    WHERE NOT was_split
    UNION ALL
    SELECT account_id, symbol, type, true, share, true FROM shared
    UNION ALL
    SELECT account_id, symbol, type, true, [whole[i] - share[i] FOR i IN range(1, 5)], false
    FROM shared
)
SELECT account_id, symbol,
       (piece[1]::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS quantity,
       (piece[2]::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS buy_value,
       (piece[3]::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS sell_value,
       (piece[4]::DECIMAL(28, 0) * 0.0001)::DECIMAL(18, 4) AS realized_pnl,
       type,
       if(is_before, 'Before 2024-07-23', 'After 2024-07-23') AS date_group,
       was_split
FROM pieces
