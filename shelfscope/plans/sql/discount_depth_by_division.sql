-- Discount depth of candidate units per division and cadence level.
SELECT division_nbr, cadence_level_flg, COUNT(*) AS units,
  AVG(1.0 - Current_Price_amt / NULLIF(regular_price_amt, 0)) AS avg_discount,
  MIN(1.0 - Current_Price_amt / NULLIF(regular_price_amt, 0)) AS min_discount,
  MAX(1.0 - Current_Price_amt / NULLIF(regular_price_amt, 0)) AS max_discount,
  SUM(regular_price_amt) AS regular_total
FROM ({{repricing_candidates}}) c GROUP BY division_nbr, cadence_level_flg
