WITH mix AS (
    SELECT trigger_address AS caller, asset, count(*) AS payments, sum(amount)::BIGINT AS amount, sum(usd) AS usd
    FROM ({priced_legs}) WHERE direction = 'in' GROUP BY ALL
), totals AS (SELECT caller, sum(usd) AS total FROM mix GROUP BY caller)
SELECT caller, asset, payments, amount, usd::DOUBLE AS usd_amount, CASE WHEN total <> 0 THEN usd::DOUBLE / total::DOUBLE END AS usd_share
FROM mix JOIN totals USING (caller)
