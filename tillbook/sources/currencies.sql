-- The six currencies in menu order.
SELECT * FROM (VALUES
    ('PHP', 1, 'Philippine Peso (PHP)'),
    ('USD', 2, 'United States Dollar (USD)'),
    ('JPY', 3, 'Japanese Yen (JPY)'),
    ('GBP', 4, 'British Pound Sterling (GBP)'),
    ('EUR', 5, 'Euro (EUR)'),
    ('CNY', 6, 'Chinese Yuan Renminni (CNY)')
) AS currencies(code, idx, label)
