-- The ten contracts that took in most of each asset.
WITH sums AS (
    SELECT asset, address, sum(amount_in)::BIGINT AS amount_in, sum(usd_amount_in::DECIMAL(38, 2))::DOUBLE AS usd_amount_in
    FROM ({flow_stats_hourly}) GROUP BY ALL HAVING sum(amount_in) > 0
)
SELECT *, row_number() OVER (PARTITION BY asset ORDER BY amount_in DESC, address)::INT AS rank FROM sums QUALIFY rank <= 10
