-- Stock rows of 2018-12-10.
SELECT * FROM inventory_history WHERE create_dt = DATE '2018-12-10'
