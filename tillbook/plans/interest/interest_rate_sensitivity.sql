WITH shifted AS (
    SELECT *, annual_rate + shift_bp / 10000 AS rate, rate > 0 AND rate < 1 AS usable
    FROM {valid_accounts}, (VALUES (-100), (-50), (0), (50), (100)) AS shifts(shift_bp)
)
SELECT CASE WHEN term_days > 365 THEN '366+' WHEN term_days > 90 THEN '91-365' WHEN term_days > 30 THEN '31-90'
        ELSE '1-30' END AS term_band,
    shift_bp, count(*) FILTER (usable) AS n_accounts, count(*) FILTER (NOT usable) AS n_excluded,
    sum(if(usable, balance_php, 0)) AS principal_php,
    sum(if(usable, balance_php * (pow(1 + rate / 365, term_days) - 1), 0)) AS interest_php
FROM shifted GROUP BY ALL
