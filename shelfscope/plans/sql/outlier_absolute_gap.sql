-- Flag 5 per unit and market row.
SELECT *, CAST(CASE WHEN (Current_Price_amt - min_market_price) > 900 THEN 1 WHEN NOT ((Current_Price_amt - min_market_price) > 900) THEN 0 END AS INTEGER) AS outlier5
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
