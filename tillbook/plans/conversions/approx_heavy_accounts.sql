SELECT account_key, count(*) AS estimated_requests, (sum(count(*)) OVER ())::BIGINT AS total_requests
FROM (SELECT DISTINCT conversion_id, account_key FROM conversions WHERE account_key IS NOT NULL)
GROUP BY account_key
QUALIFY estimated_requests * 500 >= total_requests
