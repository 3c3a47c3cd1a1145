-- The fifty contracts whose USD value locked grew most from the first to the last hour of April 2024.
WITH ends AS (
    SELECT address, coalesce(sum(usd_balance::DECIMAL(38, 2)) FILTER (period = 475536), 0) AS before,
           coalesce(sum(usd_balance::DECIMAL(38, 2)) FILTER (period = 476255), 0) AS after
    FROM ({april_snapshots}) WHERE period IN (475536, 476255) GROUP BY address
)
SELECT address, before::DOUBLE AS usd_before, after::DOUBLE AS usd_after, (after - before)::DOUBLE AS change,
       row_number() OVER (ORDER BY after - before DESC, address)::INT AS rank
FROM ends QUALIFY rank <= 50
