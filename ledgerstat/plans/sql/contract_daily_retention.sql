WITH days AS (
    SELECT DISTINCT u.timestamp // 86400 AS day, r.contract, r.trigger_address
    FROM responses r JOIN units u ON u.unit = r.trigger_unit
), seen AS (
    SELECT d.*, EXISTS (SELECT 1 FROM days n WHERE n.contract = d.contract AND n.trigger_address = d.trigger_address
                                               AND n.day BETWEEN d.day + 1 AND d.day + 7) AS back
    FROM days d
)
SELECT day, contract, count(*) AS callers, count(*) FILTER (back) AS returned,
       CASE WHEN day + 7 < (SELECT max(day) FROM days) THEN count(*) FILTER (back) / count(*) END AS retention
FROM seen GROUP BY day, contract
