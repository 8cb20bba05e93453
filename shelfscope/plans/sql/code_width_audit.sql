-- Rows per day and code column whose value is not exactly its width in ASCII digits.
WITH v AS (
  SELECT create_dt, 'division_nbr' AS column_name, division_nbr AS val, 3 AS w FROM inventory_history
  UNION ALL SELECT create_dt, 'line_nbr', line_nbr, 2 FROM inventory_history
  UNION ALL SELECT create_dt, 'subline_nbr', subline_nbr, 2 FROM inventory_history
  UNION ALL SELECT create_dt, 'class_nbr', class_nbr, 3 FROM inventory_history
  UNION ALL SELECT create_dt, 'item_nbr', item_nbr, 5 FROM inventory_history
  UNION ALL SELECT create_dt, 'sku_nbr', sku_nbr, 3 FROM inventory_history
  UNION ALL SELECT create_dt, 'store_nbr', store_nbr, 7 FROM inventory_history
)
SELECT create_dt, column_name, COUNT(*) AS bad_rows, MIN(val) AS example
FROM v
WHERE val IS NULL OR NOT regexp_full_match(val, '[0-9]{' || w || '}')
GROUP BY create_dt, column_name
