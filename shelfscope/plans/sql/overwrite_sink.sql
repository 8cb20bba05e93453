-- The decision table after being stored and read back.
SELECT * FROM ({{price_decisions}}) d
