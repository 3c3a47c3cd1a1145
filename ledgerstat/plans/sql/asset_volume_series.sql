-- Volume of each asset per hour over all contracts.
SELECT period, asset, sum(amount_in)::BIGINT AS total_amount_in, sum(amount_out)::BIGINT AS total_amount_out,
       sum(usd_amount_in::DECIMAL(38, 2))::DOUBLE AS total_usd_amount_in, count(DISTINCT address) AS contracts
FROM ({flow_stats_hourly}) GROUP BY ALL
