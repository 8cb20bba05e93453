-- Tier and new price per distinct (unit, group, division, market price, outlier4).
WITH u AS (
  SELECT DISTINCT snc_uid_cd, store_group, division_nbr, min_market_price, outlier4 FROM ({{price_decisions}}) d
),
t AS (
  SELECT *,
    ((store_group = '1' OR store_group = '2') AND outlier4 = 0 AND division_nbr IN ('022', '026', '046')) AS t1,
    (store_group = 'test' AND min_market_price < 1000) AS t2,
    (store_group = 'test' AND min_market_price >= 1000 AND min_market_price <= 2000) AS t3
  FROM u
)
SELECT snc_uid_cd, store_group, division_nbr, min_market_price, outlier4,
  CAST(CASE WHEN t1 THEN 1 WHEN NOT t1 THEN
         CASE WHEN t2 THEN 2 WHEN NOT t2 THEN CASE WHEN t3 THEN 3 WHEN NOT t3 THEN 4 END END END AS INTEGER) AS tier,
  CASE WHEN t1 THEN min_market_price * 0.9::DOUBLE WHEN NOT t1 THEN
    CASE WHEN t2 THEN min_market_price * 0.9::DOUBLE WHEN NOT t2 THEN
      CASE WHEN t3 THEN min_market_price - 100 WHEN NOT t3 THEN min_market_price - 200 END END END AS price_after_rules
FROM t
