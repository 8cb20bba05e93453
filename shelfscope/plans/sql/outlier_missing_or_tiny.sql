-- Flag 1 per unit and market row.
SELECT *, CAST(CASE WHEN ((min_market_price IS NULL OR min_market_price < 10) OR (Current_Price_amt > 100 AND min_market_price < 30 AND avg_market_price < 30)) THEN 1 WHEN NOT (((min_market_price IS NULL OR min_market_price < 10) OR (Current_Price_amt > 100 AND min_market_price < 30 AND avg_market_price < 30))) THEN 0 END AS INTEGER) AS outlier1
FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, min_market_price, avg_market_price FROM ({{price_decisions}}) d) u
