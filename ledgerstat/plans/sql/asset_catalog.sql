-- The newest registration of each asset.
SELECT asset, arg_max_null(name, registered_at) AS name, arg_max_null(decimals, registered_at) AS decimals
FROM asset_metadata GROUP BY asset
