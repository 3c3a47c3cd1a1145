-- Rows that no rollup can use, once for each rule they break.
WITH calls AS (SELECT DISTINCT * FROM responses), outs AS (SELECT DISTINCT * FROM outputs),
faults AS (
    SELECT response_id, 'missing_trigger_unit' AS reason FROM calls WHERE trigger_unit NOT IN (SELECT unit FROM units)
    UNION SELECT response_id, 'bad_bounced' FROM calls WHERE bounced NOT IN (0, 1)
    UNION SELECT response_id, 'conflicting_response' FROM calls GROUP BY response_id HAVING count(*) > 1
), wrong AS (
    SELECT unit, message_index, output_index, 'bad_amount' AS reason FROM outs WHERE NOT amount > 0
    UNION SELECT unit, message_index, output_index, 'conflicting_output' FROM outs GROUP BY ALL HAVING count(*) > 1
)
SELECT 'responses' AS table_name, response_id::VARCHAR AS row_key, reason FROM faults
UNION ALL SELECT 'outputs', unit || ':' || message_index || ':' || output_index, reason FROM wrong
