SELECT account_id,
       ln(count(*)) AS log_trades,
       ln(avg(price::DECIMAL(19, 4) * quantity)) AS log_mean_value,
       avg((trade_type = 'sell')::INTEGER) AS sell_share,
       avg((trade_date < DATE '2024-04-01')::INTEGER) AS prior_share
FROM {clean_trades}
GROUP BY 1
