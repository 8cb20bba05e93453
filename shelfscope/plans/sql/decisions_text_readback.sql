-- Decision rows after a headerless 0x01 text round trip: empty strings read back as NULL; a
-- separator or line break inside a value became a space on the way out.
SELECT * REPLACE (NULLIF(translate(store_group, chr(1) || chr(13) || chr(10), '   '), '') AS store_group, NULLIF(translate(division_nbr, chr(1) || chr(13) || chr(10), '   '), '') AS division_nbr, NULLIF(translate(item_nbr, chr(1) || chr(13) || chr(10), '   '), '') AS item_nbr, NULLIF(translate(model_nbr, chr(1) || chr(13) || chr(10), '   '), '') AS model_nbr, NULLIF(translate(current_store_nbr, chr(1) || chr(13) || chr(10), '   '), '') AS current_store_nbr, NULLIF(translate(ha_non_ha, chr(1) || chr(13) || chr(10), '   '), '') AS ha_non_ha, NULLIF(translate(region, chr(1) || chr(13) || chr(10), '   '), '') AS region, NULLIF(translate(district, chr(1) || chr(13) || chr(10), '   '), '') AS district, NULLIF(translate(location_city_desc, chr(1) || chr(13) || chr(10), '   '), '') AS location_city_desc, NULLIF(translate(store_type, chr(1) || chr(13) || chr(10), '   '), '') AS store_type, NULLIF(translate(sku_nbr, chr(1) || chr(13) || chr(10), '   '), '') AS sku_nbr, NULLIF(translate(snc_uid_cd, chr(1) || chr(13) || chr(10), '   '), '') AS snc_uid_cd, NULLIF(translate(IMA_brand_name, chr(1) || chr(13) || chr(10), '   '), '') AS IMA_brand_name, NULLIF(translate(ecom_item_desc, chr(1) || chr(13) || chr(10), '   '), '') AS ecom_item_desc, NULLIF(translate(market_data_brand_name, chr(1) || chr(13) || chr(10), '   '), '') AS market_data_brand_name, NULLIF(translate(market_item_desc, chr(1) || chr(13) || chr(10), '   '), '') AS market_item_desc, NULLIF(translate(price_comp_amazon_or_other, chr(1) || chr(13) || chr(10), '   '), '') AS price_comp_amazon_or_other, NULLIF(translate(price_change_recommendation, chr(1) || chr(13) || chr(10), '   '), '') AS price_change_recommendation, NULLIF(translate(comments, chr(1) || chr(13) || chr(10), '   '), '') AS comments, NULLIF(translate(price_match_incart, chr(1) || chr(13) || chr(10), '   '), '') AS price_match_incart, NULLIF(translate(price_match_avail, chr(1) || chr(13) || chr(10), '   '), '') AS price_match_avail, NULLIF(translate(price_match_url, chr(1) || chr(13) || chr(10), '   '), '') AS price_match_url, NULLIF(translate(price_match_competetor, chr(1) || chr(13) || chr(10), '   '), '') AS price_match_competetor, NULLIF(translate(item_condition, chr(1) || chr(13) || chr(10), '   '), '') AS item_condition, NULLIF(translate(cadence_level_flg, chr(1) || chr(13) || chr(10), '   '), '') AS cadence_level_flg)
FROM ({{price_decisions}}) d
