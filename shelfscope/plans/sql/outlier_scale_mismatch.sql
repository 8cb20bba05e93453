-- Flag 2 per unit and market row.
SELECT *, CAST(CASE WHEN (min_market_price < 100 AND avg_market_price < 100 AND Current_Price_amt > 1000) THEN 1 WHEN NOT ((min_market_price < 100 AND avg_market_price < 100 AND Current_Price_amt > 1000)) THEN 0 END AS INTEGER) AS outlier2
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
