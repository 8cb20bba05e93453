-- Hierarchy keys with two or more rows and the stock rows carrying each key.
WITH f AS (
  SELECT division_nbr, item_nbr, sku_nbr, line_nbr, subline_nbr, COUNT(*) AS hierarchy_rows,
    COUNT(DISTINCT cost_amt) AS distinct_costs
  FROM item_hierarchy GROUP BY ALL HAVING COUNT(*) >= 2
)
SELECT f.*, (SELECT COUNT(*) FROM inventory_history i WHERE i.division_nbr = f.division_nbr
  AND i.item_nbr = f.item_nbr AND i.sku_nbr = f.sku_nbr AND i.line_nbr = f.line_nbr
  AND i.subline_nbr = f.subline_nbr) AS inventory_rows
FROM f
