-- Hourly stats valued at the newest rate of each asset, whatever their hour.
WITH stats AS ({flow_stats_hourly}), rates_now AS ({unit_rates}),
priced AS (SELECT s.*, r.unit_rate FROM stats s LEFT JOIN rates_now r ON r.asset IS NOT DISTINCT FROM s.asset)
SELECT period, period_start_date, address, asset, amount_in, amount_out, {round_in} AS usd_amount_in, {round_out} AS usd_amount_out,
       triggers_count, bounced_count, num_users
FROM priced
