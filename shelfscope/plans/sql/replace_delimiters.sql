-- Report rows with pipes, tabs and line breaks in text values replaced by a space.
SELECT translate(store_group, '|' || chr(9) || chr(13) || chr(10), '    ') AS store_group, translate(division_nbr, '|' || chr(9) || chr(13) || chr(10), '    ') AS division_nbr, translate(item_nbr, '|' || chr(9) || chr(13) || chr(10), '    ') AS item_nbr, translate(model_nbr, '|' || chr(9) || chr(13) || chr(10), '    ') AS model_nbr, translate(current_store_nbr, '|' || chr(9) || chr(13) || chr(10), '    ') AS current_store_nbr, translate(ha_non_ha, '|' || chr(9) || chr(13) || chr(10), '    ') AS ha_non_ha, translate(region, '|' || chr(9) || chr(13) || chr(10), '    ') AS region, translate(district, '|' || chr(9) || chr(13) || chr(10), '    ') AS district, translate(location_city_desc, '|' || chr(9) || chr(13) || chr(10), '    ') AS location_city_desc, translate(store_type, '|' || chr(9) || chr(13) || chr(10), '    ') AS store_type, translate(sku_nbr, '|' || chr(9) || chr(13) || chr(10), '    ') AS sku_nbr, translate(sho_cost, '|' || chr(9) || chr(13) || chr(10), '    ') AS sho_cost, translate(snc_uid_cd, '|' || chr(9) || chr(13) || chr(10), '    ') AS snc_uid_cd, translate(IMA_brand_name, '|' || chr(9) || chr(13) || chr(10), '    ') AS IMA_brand_name, translate(ecom_item_desc, '|' || chr(9) || chr(13) || chr(10), '    ') AS ecom_item_desc, translate(market_data_brand_name, '|' || chr(9) || chr(13) || chr(10), '    ') AS market_data_brand_name, translate(market_item_desc, '|' || chr(9) || chr(13) || chr(10), '    ') AS market_item_desc, Current_Price_amt, regular_price_amt, min_market_price, avg_market_price, translate(price_comp_amazon_or_other, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_comp_amazon_or_other, translate(price_diff_SHO_vs_market, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_diff_SHO_vs_market, percent_off_from_market_price, translate(price_change_recommendation, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_change_recommendation, price_after_rules, translate(loss_value, '|' || chr(9) || chr(13) || chr(10), '    ') AS loss_value, translate(adj_price_vs_cost, '|' || chr(9) || chr(13) || chr(10), '    ') AS adj_price_vs_cost, translate(comments, '|' || chr(9) || chr(13) || chr(10), '    ') AS comments, translate(price_match_avail, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_match_avail, translate(price_match_incart, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_match_incart, translate(price_match_url, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_match_url, translate(price_match_competetor, '|' || chr(9) || chr(13) || chr(10), '    ') AS price_match_competetor, translate(item_condition, '|' || chr(9) || chr(13) || chr(10), '    ') AS item_condition, translate(abt_electronics_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS abt_electronics_us_price, translate(amazon_marketplace_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS amazon_marketplace_us_price, translate(amazon_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS amazon_us_price, translate(bestbuy_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS bestbuy_us_price, translate(costco_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS costco_us_price, translate(home_depot_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS home_depot_us_price, translate(jc_penney_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS jc_penney_us_price, translate(lowes_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS lowes_us_price, translate(menards_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS menards_us_price, translate(sears_us_price, '|' || chr(9) || chr(13) || chr(10), '    ') AS sears_us_price, translate(cadence_level_flg, '|' || chr(9) || chr(13) || chr(10), '    ') AS cadence_level_flg
FROM ({{recommendation_report}}) r
