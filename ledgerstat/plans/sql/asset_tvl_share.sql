-- Each contract's share of all that contracts hold of an asset, in the hour before the newest call.
WITH held AS (
    FROM ({april_snapshots}) WHERE period = (SELECT max(timestamp) // 3600 - 1 FROM units WHERE unit IN (SELECT trigger_unit FROM responses))
)
SELECT asset, address, balance, balance / nullif(sum(balance) OVER (PARTITION BY asset), 0) AS share FROM held
