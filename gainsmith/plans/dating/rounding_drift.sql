WITH buckets AS (
    SELECT account_id, symbol,
           if(trade_date < DATE '2024-07-23', 'Before', 'After') || ' 2024-07-23' AS date_group,
           sum(trade_value)::DECIMAL(30, 2) AS each_half_up,
           round(sum(exact_value), 2)::DECIMAL(30, 2) AS once_half_up,
           round_even(sum(exact_value), 2)::DECIMAL(30, 2) AS once_half_even
    FROM {sell_values}
    GROUP BY 1, 2, 3
)
SELECT *,
       (greatest(each_half_up, once_half_up, once_half_even)
        - least(each_half_up, once_half_up, once_half_even))::DECIMAL(30, 2) AS drift
FROM buckets
WHERE each_half_up <> once_half_up OR once_half_up <> once_half_even
