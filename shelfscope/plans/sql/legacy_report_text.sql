-- The report in its older text layout: a space-separated header line, then tab-separated rows with
-- NULL printed as 'NULL' and every pipe turned into a tab.
SELECT 'store_group division_nbr item_nbr model_nbr current_store_nbr ha_non_ha region district location_city_desc store_type sku_nbr sho_cost snc_uid_cd IMA_brand_name ecom_item_desc market_data_brand_name market_item_desc Current_Price_amt regular_price_amt min_market_price avg_market_price price_comp_amazon_or_other price_diff_SHO_vs_market percent_off_from_market_price price_change_recommendation price_after_rules loss_value adj_price_vs_cost comments price_match_avail price_match_incart price_match_url price_match_competetor item_condition abt_electronics_us_price amazon_marketplace_us_price amazon_us_price bestbuy_us_price costco_us_price home_depot_us_price jc_penney_us_price lowes_us_price menards_us_price sears_us_price cadence_level_flg' AS line
UNION ALL
SELECT translate(concat_ws(chr(9),
    COALESCE(CAST(store_group AS VARCHAR), 'NULL'),
    COALESCE(CAST(division_nbr AS VARCHAR), 'NULL'),
    COALESCE(CAST(item_nbr AS VARCHAR), 'NULL'),
    COALESCE(CAST(model_nbr AS VARCHAR), 'NULL'),
    COALESCE(CAST(current_store_nbr AS VARCHAR), 'NULL'),
    COALESCE(CAST(ha_non_ha AS VARCHAR), 'NULL'),
    COALESCE(CAST(region AS VARCHAR), 'NULL'),
    COALESCE(CAST(district AS VARCHAR), 'NULL'),
    COALESCE(CAST(location_city_desc AS VARCHAR), 'NULL'),
    COALESCE(CAST(store_type AS VARCHAR), 'NULL'),
    COALESCE(CAST(sku_nbr AS VARCHAR), 'NULL'),
    COALESCE(CAST(sho_cost AS VARCHAR), 'NULL'),
    COALESCE(CAST(snc_uid_cd AS VARCHAR), 'NULL'),
    COALESCE(CAST(IMA_brand_name AS VARCHAR), 'NULL'),
    COALESCE(CAST(ecom_item_desc AS VARCHAR), 'NULL'),
    COALESCE(CAST(market_data_brand_name AS VARCHAR), 'NULL'),
    COALESCE(CAST(market_item_desc AS VARCHAR), 'NULL'),
    COALESCE(CASE WHEN Current_Price_amt IS NOT NULL AND Current_Price_amt <> 0 AND abs(Current_Price_amt) < 0.001 AND CAST(Current_Price_amt AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(Current_Price_amt AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN Current_Price_amt IS NOT NULL AND Current_Price_amt <> 0 AND abs(Current_Price_amt) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(Current_Price_amt AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(Current_Price_amt AS VARCHAR) END, 'NULL'),
    COALESCE(CASE WHEN regular_price_amt IS NOT NULL AND regular_price_amt <> 0 AND abs(regular_price_amt) < 0.001 AND CAST(regular_price_amt AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(regular_price_amt AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN regular_price_amt IS NOT NULL AND regular_price_amt <> 0 AND abs(regular_price_amt) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(regular_price_amt AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(regular_price_amt AS VARCHAR) END, 'NULL'),
    COALESCE(CASE WHEN min_market_price IS NOT NULL AND min_market_price <> 0 AND abs(min_market_price) < 0.001 AND CAST(min_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(min_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN min_market_price IS NOT NULL AND min_market_price <> 0 AND abs(min_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(min_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(min_market_price AS VARCHAR) END, 'NULL'),
    COALESCE(CASE WHEN avg_market_price IS NOT NULL AND avg_market_price <> 0 AND abs(avg_market_price) < 0.001 AND CAST(avg_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(avg_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN avg_market_price IS NOT NULL AND avg_market_price <> 0 AND abs(avg_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(avg_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(avg_market_price AS VARCHAR) END, 'NULL'),
    COALESCE(CAST(price_comp_amazon_or_other AS VARCHAR), 'NULL'),
    COALESCE(CAST(price_diff_SHO_vs_market AS VARCHAR), 'NULL'),
    COALESCE(CASE WHEN percent_off_from_market_price IS NOT NULL AND percent_off_from_market_price <> 0 AND abs(percent_off_from_market_price) < 0.001 AND CAST(percent_off_from_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(percent_off_from_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN percent_off_from_market_price IS NOT NULL AND percent_off_from_market_price <> 0 AND abs(percent_off_from_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(percent_off_from_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(percent_off_from_market_price AS VARCHAR) END, 'NULL'),
    COALESCE(CAST(price_change_recommendation AS VARCHAR), 'NULL'),
    COALESCE(CASE WHEN price_after_rules IS NOT NULL AND price_after_rules <> 0 AND abs(price_after_rules) < 0.001 AND CAST(price_after_rules AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(price_after_rules AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN price_after_rules IS NOT NULL AND price_after_rules <> 0 AND abs(price_after_rules) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(price_after_rules AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(price_after_rules AS VARCHAR) END, 'NULL'),
    COALESCE(CAST(loss_value AS VARCHAR), 'NULL'),
    COALESCE(CAST(adj_price_vs_cost AS VARCHAR), 'NULL'),
    COALESCE(CAST(comments AS VARCHAR), 'NULL'),
    COALESCE(CAST(price_match_avail AS VARCHAR), 'NULL'),
    COALESCE(CAST(price_match_incart AS VARCHAR), 'NULL'),
    COALESCE(CAST(price_match_url AS VARCHAR), 'NULL'),
    COALESCE(CAST(price_match_competetor AS VARCHAR), 'NULL'),
    COALESCE(CAST(item_condition AS VARCHAR), 'NULL'),
    COALESCE(CAST(abt_electronics_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(amazon_marketplace_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(amazon_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(bestbuy_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(costco_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(home_depot_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(jc_penney_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(lowes_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(menards_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(sears_us_price AS VARCHAR), 'NULL'),
    COALESCE(CAST(cadence_level_flg AS VARCHAR), 'NULL')), '|', chr(9)) AS line
FROM ({{recommendation_report}}) r
