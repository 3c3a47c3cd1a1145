-- Share of clean calls that bounced, per contract.
WITH calls AS (
    SELECT DISTINCT r.response_id, r.contract, r.bounced
    FROM responses r JOIN units u ON u.unit = r.trigger_unit
)
SELECT contract, count(*) AS calls, count(*) FILTER (WHERE bounced = 1) AS bounced,
       count(*) FILTER (WHERE bounced = 1) / count(*) AS bounce_rate
FROM calls GROUP BY contract
