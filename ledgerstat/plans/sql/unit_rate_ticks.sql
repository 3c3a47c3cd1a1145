-- USD ticks per asset as the value of one smallest unit; NULL asset is the base coin.
WITH ticks AS (
    SELECT DISTINCT pair, rate, valid_from FROM rates WHERE suffix(pair, '_USD')
), meta AS (
    SELECT asset, arg_max_null(decimals, registered_at) AS decimals FROM asset_metadata GROUP BY asset
)
SELECT CASE WHEN t.pair = 'GBYTE_USD' THEN NULL ELSE left(t.pair, length(t.pair) - 4) END AS asset,
       t.valid_from,
       CASE WHEN t.rate = 0 THEN NULL
            WHEN t.pair = 'GBYTE_USD' THEN t.rate / 1e9
            WHEN m.decimals > 0 THEN t.rate / pow(10, m.decimals)
            ELSE t.rate END AS unit_rate
FROM ticks t LEFT JOIN meta m ON m.asset = left(t.pair, length(t.pair) - 4)
