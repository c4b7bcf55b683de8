SELECT *, 'short_term' AS type, 'exact' AS match_method
FROM {short_term_exact_matches}
UNION ALL
SELECT *, 'short_term', if(trade_date IS NULL, 'unmatched', 'fallback')
FROM {short_term_fallback_dates}
UNION ALL
SELECT *, 'long_term', if(trade_date IS NULL, 'unmatched', 'residual')
FROM {long_term_residual_matches}
