-- Payment legs of clean calls, dated by the trigger unit.
WITH calls AS (
    SELECT DISTINCT response_id, contract, trigger_address, trigger_unit, response_unit, bounced
    FROM responses
), dated AS (
    SELECT c.*, u.timestamp AS ts FROM calls c JOIN units u ON u.unit = c.trigger_unit
), outs AS (
    SELECT DISTINCT unit, message_index, output_index, address, asset, amount FROM outputs
)
SELECT d.response_id, 'in' AS direction, d.contract, d.trigger_address, d.bounced, d.ts,
       o.unit, o.message_index, o.output_index, o.asset, o.amount
FROM dated d JOIN outs o ON o.unit = d.trigger_unit AND o.address = d.contract
UNION ALL
SELECT d.response_id, 'out' AS direction, d.contract, d.trigger_address, d.bounced, d.ts,
       o.unit, o.message_index, o.output_index, o.asset, o.amount
FROM dated d JOIN outs o ON o.unit = d.response_unit AND o.address <> d.contract
