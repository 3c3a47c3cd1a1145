-- Contracts of each day by USD paid in.
WITH sums AS (SELECT period, address, sum(usd_amount_in::DECIMAL(38, 2)) AS usd FROM ({flow_stats_daily}) GROUP BY ALL)
SELECT period, address, usd::DOUBLE AS usd_amount_in, row_number() OVER (PARTITION BY period ORDER BY usd DESC NULLS LAST, address)::INT AS rank FROM sums
