-- Payment legs with their recipient, the value of one smallest unit at their time, and their value in USD.
WITH legs AS ({ledger_legs}), ticks AS (
    SELECT coalesce(asset, '') AS asset_key, valid_from, unit_rate FROM ({unit_rate_ticks})
), rated AS (
    SELECT l.*, o.address AS recipient, t.unit_rate
    FROM (SELECT *, coalesce(asset, '') AS asset_key FROM legs) l
    JOIN (SELECT DISTINCT unit, message_index, output_index, address FROM outputs) o USING (unit, message_index, output_index)
    ASOF LEFT JOIN ticks t ON t.asset_key = l.asset_key AND t.valid_from <= l.ts
)
SELECT *, ({round_amount})::DECIMAL(38, 2) AS usd FROM rated
