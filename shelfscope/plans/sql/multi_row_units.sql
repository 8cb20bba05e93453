-- Units on two or more decision rows, with distinct non-NULL values of the fanned-out columns.
SELECT snc_uid_cd, COUNT(*) AS decision_rows, COUNT(DISTINCT model_nbr) AS models,
  COUNT(DISTINCT IMA_brand_name) AS brands, COUNT(DISTINCT sho_cost) AS costs,
  COUNT(DISTINCT min_market_price) AS market_prices, COUNT(DISTINCT store_group) AS group_values
FROM ({{price_decisions}}) d GROUP BY snc_uid_cd HAVING COUNT(*) >= 2
