-- Decision rows that qualify for the report, unchanged.
SELECT * FROM ({{price_decisions}}) d
WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5
