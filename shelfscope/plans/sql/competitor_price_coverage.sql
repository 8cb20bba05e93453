-- Per division and competitor column: rows, priced rows, average price, rows below the market price.
WITH l AS (
  SELECT division_nbr, final_all, 'abt_electronics_us_price' AS competitor, abt_electronics_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'amazon_marketplace_us_price' AS competitor, amazon_marketplace_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'amazon_us_price' AS competitor, amazon_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'ashley_furniture' AS competitor, ashley_furniture AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'bestbuy_us_price' AS competitor, bestbuy_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'costco_us_price' AS competitor, costco_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'home_depot_us_price' AS competitor, home_depot_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'jc_penney_us_price' AS competitor, jc_penney_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'lowes_us_price' AS competitor, lowes_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'menards_us_price' AS competitor, menards_us_price AS price FROM market_prices
  UNION ALL SELECT division_nbr, final_all, 'sears_us_price' AS competitor, sears_us_price AS price FROM market_prices
)
SELECT division_nbr, competitor, COUNT(*) AS row_count, COUNT(price) AS priced, AVG(price) AS avg_price,
  CAST(SUM(CASE WHEN price < final_all THEN 1 ELSE 0 END) AS BIGINT) AS below_market
FROM l GROUP BY division_nbr, competitor
