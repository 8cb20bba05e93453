-- Decision rows, identical rows once.
SELECT * FROM ({{price_decisions}}) d
