-- Value of one smallest unit of each priced asset at the newest tick.
WITH newest AS (SELECT asset, max_by(coalesce(unit_rate, 0), valid_from) AS unit_rate FROM ({unit_rate_ticks}) GROUP BY asset)
SELECT asset, unit_rate FROM newest
WHERE unit_rate > 0 AND (asset IS NULL OR asset IN (SELECT asset FROM asset_definitions UNION SELECT asset FROM outputs WHERE asset IS NOT NULL))
