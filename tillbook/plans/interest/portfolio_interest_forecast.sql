SELECT day, count(*) AS n_accounts, sum(interest) AS interest_php, sum(balance) AS balance_php,
    sum(if(day = term_days, balance, 0)) AS maturing_php, sum(sum(interest)) OVER (ORDER BY day)
        AS cumulative_interest_php
FROM {interest_schedule} JOIN accounts USING (account_key) GROUP BY day
