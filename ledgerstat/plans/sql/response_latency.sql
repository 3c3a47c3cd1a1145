-- Seconds from a call's trigger unit to its response unit, per contract.
WITH delays AS (
    SELECT contract, r.timestamp - t.timestamp AS delay
    FROM (SELECT DISTINCT response_id, contract, trigger_unit, response_unit FROM responses)
    JOIN units t ON t.unit = trigger_unit JOIN units r ON r.unit = response_unit
)
SELECT contract, count(*) AS responses, avg(delay) AS mean_delay, max(delay) AS max_delay, count(*) FILTER (delay >= 3600) AS late_responses
FROM delays GROUP BY contract
