-- Daily raw amounts beside the sums of the day's hours.
WITH hourly AS (
    SELECT period // 24 AS day, address, asset, sum(amount_in)::BIGINT AS i, sum(amount_out)::BIGINT AS o FROM ({flow_stats_hourly}) GROUP BY ALL
)
SELECT d.period AS day, d.address, d.asset, coalesce(i, 0) AS hourly_amount_in, amount_in AS daily_amount_in,
       coalesce(o, 0) AS hourly_amount_out, amount_out AS daily_amount_out, coalesce(i, 0) = amount_in AND coalesce(o, 0) = amount_out AS matches
FROM ({flow_stats_daily}) d LEFT JOIN hourly h ON h.day = d.period AND h.address = d.address AND h.asset IS NOT DISTINCT FROM d.asset
