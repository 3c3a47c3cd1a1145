-- Each distinct tick with the valid_from of its pair's next tick.
SELECT pair, valid_from, lead(valid_from) OVER (PARTITION BY pair ORDER BY valid_from) AS valid_to, rate
FROM (SELECT DISTINCT pair, rate, valid_from FROM rates)
