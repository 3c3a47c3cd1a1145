-- Hours with legs, and whether a later one has legs too.
WITH hours AS (SELECT ts // 3600 AS period, count(*) AS legs FROM ({ledger_legs}) GROUP BY ALL)
SELECT period, legs, period < max(period) OVER () AS closed FROM hours
