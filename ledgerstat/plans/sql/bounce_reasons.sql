WITH failed AS (
    SELECT DISTINCT r.response_id, r.contract, r.trigger_address, u.timestamp AS ts,
           CASE WHEN json_valid(r.response) THEN r.response END AS doc
    FROM responses r JOIN units u ON u.unit = r.trigger_unit WHERE r.bounced = 1
), read AS (
    SELECT *, CASE WHEN json_type(doc) = 'OBJECT' AND json_type(doc, '$.error') = 'VARCHAR'
                   THEN regexp_replace(json_extract_string(doc, '$.error'), '[0-9]+', '#', 'g') END AS reason
    FROM failed
)
SELECT contract, reason, count(*) AS calls, count(DISTINCT trigger_address) AS callers, min(ts) AS first_seen, max(ts) AS last_seen
FROM read GROUP BY contract, reason
