SELECT branch,
       count(DISTINCT account_id) AS account_count,
       count(*) AS row_count,
       coalesce(sum(sell_value), 0)::DECIMAL(28, 4) AS total_sell_value,
       coalesce(sum(realized_pnl), 0)::DECIMAL(28, 4) AS total_realized_pnl
FROM {publish_validated_gains} LEFT JOIN accounts USING (account_id)
GROUP BY 1
