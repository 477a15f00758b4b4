"""Domain constants: currencies, operations and interest conventions."""

# Supported currencies in menu order, with their display labels.
CURRENCY_LABELS = {
    "PHP": "Philippine Peso (PHP)",
    "USD": "United States Dollar (USD)",
    "JPY": "Japanese Yen (JPY)",
    "GBP": "British Pound Sterling (GBP)",
    "EUR": "Euro (EUR)",
    "CNY": "Chinese Yuan Renminni (CNY)",
}
CODES = tuple(CURRENCY_LABELS)

# Balances are held in PHP, and every rate is the PHP price of one unit of foreign currency.
FOREIGN_CODES = tuple(code for code in CODES if code != "PHP")

# Operations in main menu order, followed by the subsets that share business rules.
OPS = ("register", "deposit", "withdraw", "exchange", "record_rate", "show_interest")
MOVEMENT_OPS = ("deposit", "withdraw")
PRICED_OPS = (*MOVEMENT_OPS, "exchange")
AMOUNT_OPS = (*PRICED_OPS, "record_rate")
BALANCE_OPS = (*MOVEMENT_OPS, "record_rate", "register")

ANNUAL_RATE = 0.05
DAYS_PER_YEAR = 365

NOT_REGISTERED = "(not registered)"
