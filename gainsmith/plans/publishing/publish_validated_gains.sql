SELECT * EXCLUDE (match_method)
FROM {attribute_gains}
WHERE account_id IN (SELECT account_id FROM {conservation_check} WHERE passed)
