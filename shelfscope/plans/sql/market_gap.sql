-- Gap to the market price per unit and market row.
SELECT *, CASE WHEN min_market_price IS NULL THEN 0.0 ELSE Current_Price_amt - min_market_price END AS price_diff_SHO_vs_market
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
