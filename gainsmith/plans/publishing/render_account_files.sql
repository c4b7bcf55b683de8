WITH lines AS (
    SELECT account_id,
           concat(
               if(symbol = '' OR regexp_matches(symbol, '[,"\r\n]'),
                  '"' || replace(symbol, '"', '""') || '"', symbol), ',',
               array_to_string([
                   coalesce(regexp_replace(rtrim(amount::VARCHAR, '0'), '\.$', '.0'), '')
                   FOR amount IN [quantity, buy_value, sell_value, realized_pnl]], ','), ',',
               trade_date, ',', date_group, ',', type) AS line
    FROM {publish_validated_gains}
)
SELECT account_id,
       count(*) AS row_count,
       'Symbol,Quantity,Buy Value,Sell Value,Realized P&L,trade_date,date_group,type' || chr(10)
           || string_agg(line || chr(10), '' ORDER BY line) AS file_text
FROM lines
GROUP BY 1
