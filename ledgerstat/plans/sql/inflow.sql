-- Per hour, contract and asset over inbound legs: amount, legs, bounced legs, callers, last id.
SELECT ts // 3600 AS period, contract AS address, asset, sum(amount)::BIGINT AS amount,
       count(*) AS triggers_count, sum(CASE WHEN bounced = 1 THEN 1 ELSE 0 END)::BIGINT AS bounced_count,
       count(DISTINCT trigger_address) AS num_users, max(response_id) AS last_response_id
FROM ({ledger_legs}) WHERE direction = 'in' GROUP BY ALL
