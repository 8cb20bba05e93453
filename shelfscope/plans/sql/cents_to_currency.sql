-- Every unit with prices converted from cents.
SELECT * REPLACE (CAST(current_price_amt AS DOUBLE) / 100 AS current_price_amt, CAST(regular_price_amt AS DOUBLE) / 100 AS regular_price_amt) FROM unit_inventory
