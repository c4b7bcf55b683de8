WITH RECURSIVE known AS (
    SELECT account_id, previous_account_id,
           nullif(translate(trim(tax_ref, ' '),
                            'abcdefghijklmnopqrstuvwxyz', 'ABCDEFGHIJKLMNOPQRSTUVWXYZ'),
                  '') AS owner
    FROM accounts
), replacements AS (
    SELECT a.account_id AS one, b.account_id AS other
    FROM known a JOIN known b ON a.previous_account_id = b.account_id
), links AS (
    FROM replacements
    UNION
    SELECT other, one FROM replacements
    UNION
    SELECT a.account_id, b.account_id FROM known a JOIN known b USING (owner)
), reach(account_id, reached) AS (
    SELECT account_id, account_id FROM known
    UNION
    SELECT account_id, other FROM reach JOIN links ON one = reached
)
SELECT account_id, min(reached) AS taxpayer_id, count(*) AS account_count FROM reach GROUP BY 1
