WITH months AS (
    SELECT last_day(DATE '2024-04-01' + to_months(number::INTEGER)) AS month_end
    FROM range(12) numbers(number)
), held AS (
    SELECT account_id, symbol, month_end, sum(if(trade_type = 'buy', quantity, -quantity)) AS units
    FROM {clean_trades} JOIN months ON trade_date <= month_end
    GROUP BY ALL
    HAVING units > 0
), closes AS (
    FROM closing_prices JOIN months ON price_date <= month_end
    WHERE close_price IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, month_end ORDER BY price_date DESC, close_price DESC) = 1
)
SELECT account_id, month_end,
       count(*) AS position_count,
       count(*) - count(close_price) AS unpriced_count,
       coalesce(sum(round(units * close_price, 2)), 0)::DECIMAL(30, 2) AS market_value
FROM held LEFT JOIN closes USING (symbol, month_end)
GROUP BY ALL
