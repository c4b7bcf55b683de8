SELECT coalesce(asset_class, 'unknown') AS asset_class, coalesce(sector, 'unknown') AS sector,
       type, date_group,
       count(*) AS row_count,
       count(DISTINCT account_id) AS account_count,
       sum(greatest(realized_pnl, 0))::DECIMAL(28, 4) AS total_profit,
       sum(least(realized_pnl, 0))::DECIMAL(28, 4) AS total_loss,
       list(realized_pnl ORDER BY realized_pnl NULLS LAST)[(count(realized_pnl) + 1) // 2]
           AS median_pnl
FROM {attribute_gains} LEFT JOIN instruments USING (symbol)
GROUP BY 1, 2, 3, 4
