SELECT g.*,
       EXISTS (
           FROM {sell_values} s
           WHERE s.received_at >= TIMESTAMP '2025-04-01'
             AND s.account_id = g.account_id AND s.symbol = g.symbol
       ) AS refreshed
FROM {attribute_gains} g
