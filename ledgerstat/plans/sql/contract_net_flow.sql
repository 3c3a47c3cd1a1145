-- What each contract took in less what it paid out, per asset.
WITH sums AS (
    SELECT address, asset, sum(amount_in)::BIGINT AS amount_in, sum(amount_out)::BIGINT AS amount_out,
           sum(usd_amount_in::DECIMAL(38, 2)) AS usd_in, sum(usd_amount_out::DECIMAL(38, 2)) AS usd_out
    FROM ({flow_stats_hourly}) GROUP BY ALL
)
SELECT address, asset, amount_in, amount_out, amount_in - amount_out AS net_amount,
       usd_in::DOUBLE AS usd_amount_in, usd_out::DOUBLE AS usd_amount_out, (usd_in - usd_out)::DOUBLE AS usd_net
FROM sums
