-- Cheapest competitor below our price, per distinct (unit, current price, ten prices).
WITH u AS (
  SELECT DISTINCT snc_uid_cd, Current_Price_amt, abt_electronics_us_price, amazon_marketplace_us_price,
    amazon_us_price, bestbuy_us_price, costco_us_price, home_depot_us_price, jc_penney_us_price,
    lowes_us_price, menards_us_price, sears_us_price
  FROM ({{price_decisions}}) d
),
k AS (SELECT row_number() OVER () AS rid, * FROM u),
p AS (
  SELECT rid, 'abt_electronics_us_price' AS competitor, abt_electronics_us_price AS price FROM k
  UNION ALL SELECT rid, 'amazon_marketplace_us_price', amazon_marketplace_us_price FROM k
  UNION ALL SELECT rid, 'amazon_us_price', amazon_us_price FROM k
  UNION ALL SELECT rid, 'bestbuy_us_price', bestbuy_us_price FROM k
  UNION ALL SELECT rid, 'costco_us_price', costco_us_price FROM k
  UNION ALL SELECT rid, 'home_depot_us_price', home_depot_us_price FROM k
  UNION ALL SELECT rid, 'jc_penney_us_price', jc_penney_us_price FROM k
  UNION ALL SELECT rid, 'lowes_us_price', lowes_us_price FROM k
  UNION ALL SELECT rid, 'menards_us_price', menards_us_price FROM k
  UNION ALL SELECT rid, 'sears_us_price', sears_us_price FROM k
),
best AS (
  SELECT rid, competitor, price,
    row_number() OVER (PARTITION BY rid ORDER BY price, competitor) AS rn
  FROM p WHERE price IS NOT NULL
)
SELECT k.snc_uid_cd, k.Current_Price_amt, b.competitor, b.price AS low_price, k.Current_Price_amt - b.price AS undercut
FROM k JOIN best b ON b.rid = k.rid AND b.rn = 1
WHERE b.price < k.Current_Price_amt
