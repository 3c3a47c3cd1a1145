-- Payments by which the response of one contract calls another.
WITH calls AS (SELECT DISTINCT response_id, contract, trigger_unit, response_unit FROM responses),
outs AS (SELECT DISTINCT unit, message_index, output_index, address, asset, amount FROM outputs),
payers AS (SELECT DISTINCT contract AS payer, response_unit AS unit FROM calls),
payees AS (SELECT DISTINCT contract AS payee, trigger_unit AS unit FROM calls)
SELECT payer, payee, asset, count(*) AS payments, sum(amount)::BIGINT AS amount
FROM outs JOIN payers USING (unit) JOIN payees ON payees.unit = outs.unit AND payee = address
WHERE payer <> payee GROUP BY ALL
