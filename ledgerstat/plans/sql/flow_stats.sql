-- Closed-period flow statistics; {length} is 3600 (hours) or 86400 (days).
-- Written as two aggregates and a full outer join, independently of the
-- single-pass form used on Spark.
WITH legs AS ({ledger_legs}),
inflow AS (
    SELECT ts // {length} AS period, contract AS address, asset, sum(amount) AS amount,
           count(*) AS n, sum(CASE WHEN bounced = 1 THEN 1 ELSE 0 END) AS b,
           count(DISTINCT trigger_address) AS users, max(response_id) AS last_id
    FROM legs WHERE direction = 'in' GROUP BY ALL
), outflow AS (
    SELECT ts // {length} AS period, contract AS address, asset, sum(amount) AS amount,
           count(*) AS n, sum(CASE WHEN bounced = 1 THEN 1 ELSE 0 END) AS b,
           count(DISTINCT trigger_address) AS users, max(response_id) AS last_id
    FROM legs WHERE direction = 'out' GROUP BY ALL
), merged AS (
    SELECT coalesce(i.period, o.period) AS period, coalesce(i.address, o.address) AS address,
           CASE WHEN i.period IS NOT NULL THEN i.asset ELSE o.asset END AS asset,
           coalesce(i.amount, 0)::BIGINT AS amount_in, coalesce(o.amount, 0)::BIGINT AS amount_out,
           CASE WHEN i.period IS NOT NULL THEN i.n ELSE o.n END::BIGINT AS triggers_count,
           CASE WHEN i.period IS NOT NULL THEN i.b ELSE o.b END::BIGINT AS bounced_count,
           CASE WHEN i.period IS NOT NULL THEN i.users ELSE o.users END::BIGINT AS num_users,
           greatest(i.last_id, o.last_id) AS last_response_id
    FROM inflow i FULL OUTER JOIN outflow o
      ON i.period = o.period AND i.address = o.address AND i.asset IS NOT DISTINCT FROM o.asset
), closed AS (
    SELECT *, coalesce(asset, '') AS asset_key, (period + 1) * {length} AS at
    FROM merged WHERE period < (SELECT max(period) FROM merged)
), ticks AS (
    SELECT coalesce(asset, '') AS asset_key, valid_from, unit_rate FROM ({unit_rate_ticks})
), priced AS (
    SELECT c.*, t.unit_rate FROM closed c ASOF LEFT JOIN ticks t
      ON t.asset_key = c.asset_key AND t.valid_from <= c.at
)
SELECT period, to_timestamp(period * {length}) AS period_start_date, address, asset, amount_in, amount_out,
       {round_in} AS usd_amount_in, {round_out} AS usd_amount_out,
       triggers_count, bounced_count, num_users
FROM priced
