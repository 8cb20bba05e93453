-- Ratio statistics per store group and division, once per (unit, market price, group).
WITH u AS (
  SELECT snc_uid_cd, min_market_price, store_group, any_value(division_nbr) AS division_nbr,
    any_value(percent_off_from_market_price) AS ratio, any_value(Current_Price_amt) AS c
  FROM ({{price_decisions}}) d WHERE min_market_price IS NOT NULL
  GROUP BY snc_uid_cd, min_market_price, store_group
)
SELECT store_group, division_nbr, COUNT(*) AS units, AVG(ratio) AS avg_ratio,
  CAST(SUM(CASE WHEN c > min_market_price THEN 1 ELSE 0 END) AS BIGINT) AS above_market
FROM u GROUP BY store_group, division_nbr
