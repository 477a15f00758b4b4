SELECT account_key, term_days, if(term_days >= 1, NULL, 'BAD_DAYS') AS reason FROM accounts
