-- Recommendation report: empty strings read as NULL, actionable rows, one row per key set with the
-- largest cost, formatted values.
WITH d AS ({{price_decisions}}),
n AS (
  SELECT NULLIF(store_group, '') AS store_group, NULLIF(division_nbr, '') AS division_nbr,
    NULLIF(item_nbr, '') AS item_nbr, NULLIF(model_nbr, '') AS model_nbr,
    NULLIF(current_store_nbr, '') AS current_store_nbr, NULLIF(ha_non_ha, '') AS ha_non_ha,
    NULLIF(region, '') AS region, NULLIF(district, '') AS district,
    NULLIF(location_city_desc, '') AS location_city_desc, NULLIF(store_type, '') AS store_type,
    NULLIF(sku_nbr, '') AS sku_nbr, sho_cost, NULLIF(snc_uid_cd, '') AS snc_uid_cd,
    NULLIF(IMA_brand_name, '') AS IMA_brand_name, NULLIF(ecom_item_desc, '') AS ecom_item_desc,
    NULLIF(market_data_brand_name, '') AS market_data_brand_name,
    NULLIF(market_item_desc, '') AS market_item_desc, Current_Price_amt, regular_price_amt,
    min_market_price, avg_market_price, NULLIF(price_comp_amazon_or_other, '') AS price_comp_amazon_or_other,
    price_diff_SHO_vs_market, percent_off_from_market_price,
    NULLIF(price_change_recommendation, '') AS price_change_recommendation, price_after_rules, loss_value,
    adjusted_price_vs_cost, NULLIF(comments, '') AS comments, NULLIF(price_match_incart, '') AS price_match_incart,
    NULLIF(price_match_avail, '') AS price_match_avail, NULLIF(price_match_url, '') AS price_match_url,
    NULLIF(price_match_competetor, '') AS price_match_competetor, NULLIF(item_condition, '') AS item_condition,
    abt_electronics_us_price, amazon_marketplace_us_price, amazon_us_price, bestbuy_us_price, costco_us_price,
    home_depot_us_price, jc_penney_us_price, lowes_us_price, menards_us_price, sears_us_price,
    NULLIF(cadence_level_flg, '') AS cadence_level_flg
  FROM d
)
SELECT
  store_group, division_nbr, item_nbr, model_nbr, current_store_nbr, ha_non_ha, region, district,
  '"' || location_city_desc || '"' AS location_city_desc, store_type, sku_nbr,
  CASE WHEN max(sho_cost) IS NULL THEN '-' ELSE CAST(max(sho_cost) AS VARCHAR) END AS sho_cost,
  snc_uid_cd, IMA_brand_name, '"' || ecom_item_desc || '"' AS ecom_item_desc, market_data_brand_name,
  '"' || market_item_desc || '"' AS market_item_desc, Current_Price_amt, regular_price_amt,
  min_market_price, avg_market_price, price_comp_amazon_or_other,
  CASE WHEN max(sho_cost) IS NULL THEN '-' ELSE CAST(price_after_rules - max(sho_cost) AS VARCHAR) END AS price_diff_SHO_vs_market,
  percent_off_from_market_price, price_change_recommendation, price_after_rules,
  CASE WHEN loss_value IS NULL THEN '-' ELSE CAST(loss_value AS VARCHAR) END AS loss_value,
  CASE WHEN max(sho_cost) IS NULL THEN '-' ELSE CAST(price_after_rules - max(sho_cost) AS VARCHAR) END AS adj_price_vs_cost,
  CASE WHEN comments IS NULL THEN '' ELSE comments END AS comments,
  price_match_avail, price_match_incart, price_match_url, price_match_competetor, item_condition,
  CASE WHEN abt_electronics_us_price IS NULL THEN '-' ELSE CAST(abt_electronics_us_price AS VARCHAR) END AS abt_electronics_us_price,
  CASE WHEN amazon_marketplace_us_price IS NULL THEN '-' ELSE CAST(amazon_marketplace_us_price AS VARCHAR) END AS amazon_marketplace_us_price,
  CASE WHEN amazon_us_price IS NULL THEN '-' ELSE CAST(amazon_us_price AS VARCHAR) END AS amazon_us_price,
  CASE WHEN bestbuy_us_price IS NULL THEN '-' ELSE CAST(bestbuy_us_price AS VARCHAR) END AS bestbuy_us_price,
  CASE WHEN costco_us_price IS NULL THEN '-' ELSE CAST(costco_us_price AS VARCHAR) END AS costco_us_price,
  CASE WHEN home_depot_us_price IS NULL THEN '-' ELSE CAST(home_depot_us_price AS VARCHAR) END AS home_depot_us_price,
  CASE WHEN jc_penney_us_price IS NULL THEN '-' ELSE CAST(jc_penney_us_price AS VARCHAR) END AS jc_penney_us_price,
  CASE WHEN lowes_us_price IS NULL THEN '-' ELSE CAST(lowes_us_price AS VARCHAR) END AS lowes_us_price,
  CASE WHEN menards_us_price IS NULL THEN '-' ELSE CAST(menards_us_price AS VARCHAR) END AS menards_us_price,
  CASE WHEN sears_us_price IS NULL THEN '-' ELSE CAST(sears_us_price AS VARCHAR) END AS sears_us_price,
  CASE WHEN cadence_level_flg IS NULL THEN '-' ELSE cadence_level_flg END AS cadence_level_flg
FROM n
WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5
GROUP BY store_group, division_nbr, item_nbr, model_nbr, current_store_nbr, ha_non_ha, region, district,
  location_city_desc, store_type, sku_nbr, snc_uid_cd, IMA_brand_name, ecom_item_desc, market_data_brand_name,
  market_item_desc, Current_Price_amt, regular_price_amt, min_market_price, avg_market_price,
  price_comp_amazon_or_other, percent_off_from_market_price, price_change_recommendation, price_after_rules,
  loss_value, comments, price_match_incart, price_match_avail, price_match_url, price_match_competetor,
  item_condition, abt_electronics_us_price, amazon_marketplace_us_price, amazon_us_price, bestbuy_us_price,
  costco_us_price, home_depot_us_price, jc_penney_us_price, lowes_us_price, menards_us_price, sears_us_price,
  cadence_level_flg
