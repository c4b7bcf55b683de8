SELECT nets.*,
       whole_year_tax,
       (period_tax - whole_year_tax)::DECIMAL(28, 2) AS tax_gap,
       passed AS check_passed
FROM {account_nets} nets
JOIN (
    SELECT account_id, sum(tax_calculated)::DECIMAL(28, 2) AS whole_year_tax
    FROM {tax_whole_year}
    GROUP BY 1
) USING (account_id)
JOIN {conservation_check} USING (account_id)
