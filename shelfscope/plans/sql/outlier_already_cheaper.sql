-- Flag 4 per unit and market row.
SELECT *, CAST(CASE WHEN Current_Price_amt > (min_market_price - min_market_price * 0.1::DOUBLE) THEN 0 WHEN NOT (Current_Price_amt > (min_market_price - min_market_price * 0.1::DOUBLE)) THEN 1 END AS INTEGER) AS outlier4
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
