-- Flag 3 per unit and market row.
SELECT *, CAST(CASE WHEN (min_market_price < 400 AND percent_off_from_market_price > 0.5) THEN 1 WHEN NOT ((min_market_price < 400 AND percent_off_from_market_price > 0.5)) THEN 0 END AS INTEGER) AS outlier3
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price, percent_off_from_market_price FROM ({{price_decisions}}) d) u
