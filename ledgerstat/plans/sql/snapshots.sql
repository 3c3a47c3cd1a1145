-- Balances at the start of each hour from {first} to {last}, valued in USD.
WITH marks AS (
    SELECT * FROM (SELECT unnest(range({first}, {last} + 1)) AS period), (SELECT DISTINCT address, asset FROM balance_updates)
), held AS (
    SELECT m.period, m.address, nullif(m.asset, 'base') AS asset, u.balance
    FROM marks m ASOF JOIN balance_updates u ON u.address = m.address AND u.asset = m.asset AND epoch(u.updated_at) <= m.period * 3600
), kept AS (
    SELECT h.*, coalesce(h.asset, '') AS asset_key, h.period * 3600 AS at FROM held h
    WHERE NOT EXISTS (FROM asset_definitions d WHERE d.asset = h.asset AND d.definer_address = h.address AND coalesce(d.cap, 0) = 0)
), ticks AS (SELECT coalesce(asset, '') AS asset_key, valid_from, unit_rate FROM ({unit_rate_ticks})),
priced AS (SELECT k.*, t.unit_rate FROM kept k ASOF LEFT JOIN ticks t ON t.asset_key = k.asset_key AND t.valid_from <= k.at)
SELECT period, to_timestamp(period * 3600) AS date, address, asset, balance, {round_balance} AS usd_balance FROM priced
