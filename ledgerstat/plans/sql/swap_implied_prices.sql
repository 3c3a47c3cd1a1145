WITH legs AS (SELECT *, coalesce(asset, '') AS k FROM ({priced_legs}) WHERE bounced = 0),
paid AS (
    SELECT l.response_id, l.ts, l.k, sum(l.amount) AS amount, any_value(l.unit_rate) AS rate
    FROM legs l WHERE direction = 'in'
      AND NOT (k = '' AND EXISTS (SELECT 1 FROM legs m WHERE m.response_id = l.response_id AND m.direction = 'in' AND m.k <> ''))
    GROUP BY l.response_id, l.ts, l.k QUALIFY count(*) OVER (PARTITION BY l.response_id) = 1
), got AS (
    SELECT response_id, k, sum(amount) AS amount, any_value(unit_rate) AS rate
    FROM legs WHERE direction = 'out' AND recipient = trigger_address
    GROUP BY response_id, k QUALIFY count(*) OVER (PARTITION BY response_id) = 1
), swaps AS (
    SELECT p.ts, p.k AS pk, p.amount AS pa, p.rate AS pr, g.k AS gk, g.amount AS ga, g.rate AS gr
    FROM paid p JOIN got g ON g.response_id = p.response_id AND g.k <> p.k
), sides AS (
    SELECT ts // 86400 AS day, pk AS k, pa AS amount, ga * gr AS usd FROM swaps WHERE gr IS NOT NULL
    UNION ALL SELECT ts // 86400, gk, ga, pa * pr FROM swaps WHERE pr IS NOT NULL
), daily AS (
    SELECT day, k, (day + 1) * 86400 AS at, count(*) AS swaps, sum(amount)::BIGINT AS amount, sum(usd) AS usd FROM sides GROUP BY ALL
), ticks AS (SELECT coalesce(asset, '') AS k, valid_from, unit_rate FROM ({unit_rate_ticks}))
SELECT d.day, nullif(d.k, '') AS asset, d.swaps, d.amount, CASE WHEN d.amount <> 0 THEN d.usd / d.amount END AS implied_rate, t.unit_rate AS listed_rate
FROM daily d ASOF LEFT JOIN ticks t ON t.k = d.k AND t.valid_from <= d.at
