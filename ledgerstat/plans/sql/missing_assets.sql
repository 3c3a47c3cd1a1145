-- Assets that moved in calls and were never registered.
SELECT DISTINCT asset FROM ({ledger_legs}) WHERE asset IS NOT NULL AND asset NOT IN (SELECT asset FROM asset_metadata)
