-- Stock rows at stores of the store table.
SELECT * FROM inventory_history WHERE store_nbr IN (SELECT store_nbr FROM outlet_stores)
