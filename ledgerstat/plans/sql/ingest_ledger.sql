-- Rows read from each feed, copies among them, and distinct rows that are and aren't usable.
WITH calls AS (
    SELECT 'responses' AS table_name, count(*) AS n, coalesce(bounced NOT IN (0, 1), true) OR trigger_unit NOT IN (SELECT unit FROM units) AS bad
    FROM responses GROUP BY response_id, contract, trigger_address, trigger_unit, response_unit, bounced, response, creation_date
), dates AS (
    SELECT 'units' AS table_name, count(*) AS n, timestamp IS NULL AS bad FROM units GROUP BY unit, timestamp, main_chain_index
), payments AS (
    SELECT 'outputs' AS table_name, count(*) AS n, coalesce(amount <= 0, true) AS bad
    FROM outputs GROUP BY unit, message_index, output_index, address, asset, amount
)
SELECT table_name, sum(n)::BIGINT AS rows_read, (sum(n) - count(*))::BIGINT AS repeated_rows, count(*) FILTER (bad) AS quarantined, count(*) FILTER (NOT bad) AS rows_kept
FROM (FROM calls UNION ALL FROM dates UNION ALL FROM payments) GROUP BY table_name
