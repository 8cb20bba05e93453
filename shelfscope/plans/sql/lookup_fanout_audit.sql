-- Pricing lookup keys with two or more rows, with distinct rows and candidate units carrying the key.
WITH c AS ({{repricing_candidates}}),
ci AS (SELECT division_nbr, item_nbr, COUNT(*) AS n FROM c GROUP BY ALL),
cs AS (SELECT store_nbr, COUNT(*) AS n FROM c GROUP BY ALL),
f AS (
  SELECT 'item_models' AS lookup, division_nbr, item_nbr, CAST(NULL AS VARCHAR) AS store_nbr, COUNT(*) AS lookup_rows,
    COUNT(DISTINCT (division_nbr, item_nbr, model_nbr)) AS distinct_rows FROM item_models GROUP BY division_nbr, item_nbr
  UNION ALL
  SELECT 'item_hierarchy', division_nbr, item_nbr, NULL, COUNT(*),
    COUNT(DISTINCT (division_nbr, line_nbr, subline_nbr, class_nbr, item_nbr, sku_nbr, brand_nm, cost_amt))
  FROM item_hierarchy GROUP BY division_nbr, item_nbr
  UNION ALL
  SELECT 'core_costs', division_nbr, item_nbr, NULL, COUNT(*), COUNT(DISTINCT (division_nbr, item_nbr, core_cost))
  FROM core_costs GROUP BY division_nbr, item_nbr
  UNION ALL
  SELECT 'market_prices', division_nbr, item_nbr, NULL, COUNT(*), COUNT(DISTINCT m) FROM market_prices m
  GROUP BY division_nbr, item_nbr
  UNION ALL
  SELECT 'store_profiles', NULL, NULL, store_nbr, COUNT(*),
    COUNT(DISTINCT (store_nbr, region, district, location_city_desc, store_format, store_group))
  FROM store_profiles GROUP BY store_nbr
)
SELECT f.lookup, f.division_nbr, f.item_nbr, f.store_nbr, f.lookup_rows, f.distinct_rows,
  CAST(COALESCE(ci.n, cs.n, 0) AS BIGINT) AS candidate_units
FROM f
LEFT JOIN ci ON f.store_nbr IS NULL AND ci.division_nbr = f.division_nbr AND ci.item_nbr = f.item_nbr
LEFT JOIN cs ON f.store_nbr IS NOT NULL AND cs.store_nbr = f.store_nbr
WHERE f.lookup_rows >= 2
