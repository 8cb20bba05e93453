-- Catalog items per division with a market row and with a market price.
WITH c AS (SELECT DISTINCT division_nbr, item_nbr FROM item_hierarchy),
m AS (SELECT division_nbr, item_nbr, MAX(CASE WHEN final_all IS NOT NULL THEN 1 ELSE 0 END) AS priced
      FROM market_prices GROUP BY ALL)
SELECT c.division_nbr, COUNT(*) AS catalog_items, COUNT(m.priced) AS tracked_items,
  CAST(SUM(COALESCE(m.priced, 0)) AS BIGINT) AS priced_items,
  CAST(SUM(COALESCE(m.priced, 0)) AS DOUBLE) / COUNT(*) AS coverage
FROM c LEFT JOIN m ON c.division_nbr = m.division_nbr AND c.item_nbr = m.item_nbr
GROUP BY c.division_nbr
