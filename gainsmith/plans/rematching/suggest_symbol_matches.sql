WITH stated AS (
    SELECT DISTINCT account_id, symbol FROM {tagged_statements} WHERE symbol IS NOT NULL
), sold AS (
    SELECT account_id, symbol FROM {symbol_totals} WHERE symbol IS NOT NULL
), pairs AS (
    SELECT account_id, o.symbol, c.symbol AS suggested_symbol,
           [translate(trim(name, ' '), 'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ')
            FOR name IN [o.symbol, c.symbol]] AS spellings
    FROM (FROM stated EXCEPT FROM sold) o JOIN (FROM sold EXCEPT FROM stated) c USING (account_id)
), recoded AS (
    -- levenshtein counts bytes, so each distinct character of a pair becomes a single byte.
    SELECT *,
           [concat('', array_to_string(
                [chr(list_position(alphabet, letter)::INTEGER)
                 FOR letter IN string_split(spelling, '') IF letter <> ''], ''))
            FOR spelling IN spellings] AS codes
    FROM (
        SELECT *, list_distinct(string_split(spellings[1] || spellings[2], '')) AS alphabet
        FROM pairs
    )
)
SELECT account_id, symbol, suggested_symbol, levenshtein(codes[1], codes[2])::INTEGER AS distance
FROM recoded
WHERE distance <= 2
QUALIFY row_number() OVER (PARTITION BY account_id, symbol ORDER BY distance, suggested_symbol) = 1
