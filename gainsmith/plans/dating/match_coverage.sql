SELECT type, match_method, date_group,
       count(*) AS row_count,
       count(DISTINCT account_id) AS account_count,
       coalesce(sum(sell_value), 0)::DECIMAL(28, 4) AS total_sell_value,
       coalesce(sum(realized_pnl), 0)::DECIMAL(28, 4) AS total_realized_pnl,
       count(*) / sum(count(*)) OVER (PARTITION BY type) AS row_share
FROM {attribute_gains}
GROUP BY 1, 2, 3
