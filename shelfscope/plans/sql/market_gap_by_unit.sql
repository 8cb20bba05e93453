-- Gap and relative gap per distinct (unit, current price, market price).
SELECT snc_uid_cd, Current_Price_amt, min_market_price,
  CASE WHEN min_market_price IS NULL THEN 0.0 ELSE Current_Price_amt - min_market_price END AS gap,
  CASE WHEN min_market_price IS NULL THEN 0.0
       ELSE (Current_Price_amt - min_market_price) / NULLIF(Current_Price_amt, 0) END AS gap_ratio
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price FROM ({{price_decisions}}) d) u
