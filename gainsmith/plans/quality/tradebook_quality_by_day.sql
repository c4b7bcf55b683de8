SELECT received_at::DATE AS received_on,
       count(*) AS row_count,
       count(*) FILTER (delivery > 1) AS repeat_rows,
       count(*) FILTER (symbol IS NULL OR trade_type IS NULL OR trade_date IS NULL
                        OR quantity IS NULL OR price IS NULL) AS incomplete_rows,
       count(*) FILTER (trade_type NOT IN ('buy', 'sell')) AS odd_type_rows,
       count(*) FILTER (quantity <= 0 OR price <= 0) AS not_positive_rows,
       count(*) FILTER (received_at > executed_at + INTERVAL 24 HOUR) AS late_rows,
       count(*) FILTER (trade_type = 'sell'
                        AND trade_date NOT BETWEEN '2024-04-01' AND '2025-03-31') AS stray_sells
FROM (
    SELECT *, row_number() OVER (PARTITION BY trade_id ORDER BY received_at) AS delivery
    FROM tradebook
)
GROUP BY 1
