WITH amounts AS (
    SELECT account_id,
           -least(short_net_before, 0) - least(short_net_after, 0) AS short_loss,
           greatest(short_net_after, 0) AS short_after,
           greatest(short_net_before, 0) AS short_before,
           greatest(long_net_after + least(long_net_before, 0), 0) AS long_after,
           greatest(long_net_before + least(long_net_after, 0), 0) AS long_before,
           greatest(-long_net_before - long_net_after, 0) AS long_loss_unused,
           short_after - short_loss AS through_first,
           through_first + short_before AS through_second,
           through_second + long_after AS through_third,
           through_third + long_before AS through_all
    FROM {account_nets}
)
SELECT account_id,
       least(short_before, greatest(through_second, 0))::DECIMAL(28, 4) AS taxable_short_before,
       least(short_after, greatest(through_first, 0))::DECIMAL(28, 4) AS taxable_short_after,
       least(long_before, greatest(through_all, 0))::DECIMAL(28, 4) AS taxable_long_before,
       least(long_after, greatest(through_third, 0))::DECIMAL(28, 4) AS taxable_long_after,
       (round(taxable_short_before * 0.15, 2) + round(taxable_short_after * 0.20, 2)
        + round(taxable_long_before * 0.10, 2) + round(taxable_long_after * 0.125, 2)
       )::DECIMAL(28, 2) AS tax_due,
       greatest(-through_all, 0)::DECIMAL(28, 4) AS short_loss_left,
       long_loss_unused::DECIMAL(28, 4) AS long_loss_left
FROM amounts
