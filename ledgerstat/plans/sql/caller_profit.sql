WITH callers AS (
    SELECT DISTINCT r.trigger_address AS caller FROM responses r JOIN units u ON u.unit = r.trigger_unit
), legs AS ({priced_legs}), paid AS (
    SELECT trigger_address AS caller, sum(usd) AS usd, count(*) - count(usd) AS unpriced FROM legs WHERE direction = 'in' GROUP BY ALL
), received AS (
    SELECT recipient AS caller, sum(usd) AS usd, count(*) - count(usd) AS unpriced FROM legs WHERE direction = 'out' GROUP BY ALL
), sides AS (
    SELECT c.caller, CASE WHEN p.caller IS NULL THEN 0 ELSE p.usd END AS paid, CASE WHEN r.caller IS NULL THEN 0 ELSE r.usd END AS received,
           coalesce(p.unpriced, 0) + coalesce(r.unpriced, 0) AS unpriced_legs
    FROM callers c LEFT JOIN paid p ON p.caller = c.caller LEFT JOIN received r ON r.caller = c.caller
)
SELECT caller, paid::DOUBLE AS usd_paid, received::DOUBLE AS usd_received, (received - paid)::DOUBLE AS usd_net, unpriced_legs FROM sides
