WITH placed AS (
    SELECT coalesce(branch, 'unknown') AS branch, coalesce(segment, 'unknown') AS segment,
           short_net_before + short_net_after + long_net_before + long_net_after AS net,
           period_tax
    FROM {account_nets} LEFT JOIN accounts USING (account_id)
)
SELECT CASE WHEN branch IS NULL THEN 'total' WHEN segment IS NULL THEN 'branch' ELSE 'segment' END
           AS grain,
       branch, segment,
       count(*) AS account_count,
       count(*) FILTER (period_tax > 0) AS taxed_accounts,
       sum(net)::DECIMAL(28, 4) AS total_net,
       sum(period_tax)::DECIMAL(28, 2) AS total_tax
FROM placed
GROUP BY ROLLUP (branch, segment)
HAVING count(*) > 0
