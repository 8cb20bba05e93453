-- Actionable decisions (empty text as NULL) collapsed per report key set with the largest cost.
SELECT store_group, division_nbr, item_nbr, model_nbr, current_store_nbr, ha_non_ha, region, district, location_city_desc, store_type, sku_nbr, snc_uid_cd, IMA_brand_name, ecom_item_desc, market_data_brand_name, market_item_desc, Current_Price_amt, regular_price_amt, min_market_price, avg_market_price, price_comp_amazon_or_other, percent_off_from_market_price, price_change_recommendation, price_after_rules, loss_value, comments, price_match_incart, price_match_avail, price_match_url, price_match_competetor, item_condition, abt_electronics_us_price, amazon_marketplace_us_price, amazon_us_price, bestbuy_us_price, costco_us_price, home_depot_us_price, jc_penney_us_price, lowes_us_price, menards_us_price, sears_us_price, cadence_level_flg, MAX(sho_cost) AS max_cost
FROM (SELECT * FROM ({{decisions_text_readback}}) d
  WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5) a
GROUP BY store_group, division_nbr, item_nbr, model_nbr, current_store_nbr, ha_non_ha, region, district, location_city_desc, store_type, sku_nbr, snc_uid_cd, IMA_brand_name, ecom_item_desc, market_data_brand_name, market_item_desc, Current_Price_amt, regular_price_amt, min_market_price, avg_market_price, price_comp_amazon_or_other, percent_off_from_market_price, price_change_recommendation, price_after_rules, loss_value, comments, price_match_incart, price_match_avail, price_match_url, price_match_competetor, item_condition, abt_electronics_us_price, amazon_marketplace_us_price, amazon_us_price, bestbuy_us_price, costco_us_price, home_depot_us_price, jc_penney_us_price, lowes_us_price, menards_us_price, sears_us_price, cadence_level_flg
