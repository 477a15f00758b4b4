SELECT session_id, 'BALANCE' AS invariant FROM opening_state
WHERE balance_php IS NULL OR isnan(balance_php) OR balance_php < 0
UNION ALL
SELECT session_id, 'BASE_RATE' FROM opening_state
WHERE [entry.rate FOR entry IN rates IF entry.code = 'PHP'][1] IS DISTINCT FROM 1
UNION ALL
SELECT session_id, 'CODES' FROM opening_state
WHERE [entry.code FOR entry IN rates] IS DISTINCT FROM ['PHP', 'USD', 'JPY', 'GBP', 'EUR', 'CNY']
UNION ALL
SELECT session_id, 'ANNUAL_RATE' FROM opening_state
WHERE (annual_rate > 0 AND annual_rate < 1) IS NOT TRUE
