-- The stock history scanned through the catalog.
SELECT * FROM inventory_history
