-- The ledger with every column that the reports draw on.
WITH priced AS {priced_commands}
SELECT * FROM {settled_commands}
