-- Relative gap per unit and market row.
SELECT *, CASE WHEN min_market_price IS NULL THEN 0.0 ELSE (Current_Price_amt - min_market_price) / NULLIF(Current_Price_amt, 0) END AS percent_off_from_market_price
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
