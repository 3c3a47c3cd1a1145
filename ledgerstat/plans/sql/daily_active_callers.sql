-- Distinct callers and calls per day over clean calls.
WITH calls AS (
    SELECT DISTINCT r.response_id, r.trigger_address, u.timestamp AS ts
    FROM responses r JOIN units u ON u.unit = r.trigger_unit
)
SELECT ts // 86400 AS day, count(DISTINCT trigger_address) AS callers, count(*) AS calls
FROM calls GROUP BY ALL
