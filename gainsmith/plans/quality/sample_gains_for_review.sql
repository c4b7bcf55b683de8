SELECT type, match_method,
       (row_number() OVER (
           PARTITION BY type, match_method
           ORDER BY sha256(account_id || '|' || type || '|' || symbol)))::INTEGER AS draw_no,
       account_id, symbol,
       count(*) OVER (PARTITION BY type, match_method) AS stratum_size,
       stratum_size / least(stratum_size, 200) AS weight
FROM (SELECT DISTINCT type, match_method, account_id, symbol FROM {attribute_gains})
WHERE symbol IS NOT NULL
QUALIFY draw_no <= 200
