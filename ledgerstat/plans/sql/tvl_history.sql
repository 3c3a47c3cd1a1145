-- USD value locked in each contract at every hour of April 2024.
SELECT period, address, sum(usd_balance::DECIMAL(38, 2))::DOUBLE AS usd_balance, count(*) AS assets FROM ({april_snapshots}) GROUP BY ALL
