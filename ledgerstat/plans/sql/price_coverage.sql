-- Per asset of the hourly stats: rows, rows without any USD value, raw inflow.
SELECT asset, count(*) AS stats_rows,
       count(*) FILTER (WHERE usd_amount_in IS NULL AND usd_amount_out IS NULL) AS unpriced_rows,
       sum(amount_in)::BIGINT AS amount_in
FROM ({flow_stats_hourly}) GROUP BY asset
