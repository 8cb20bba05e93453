-- Report lines read back as text: every value as text, NULL empty, pipes, tabs and line breaks as spaces.
-- Doubles use the JVM's text form, which writes magnitudes under 0.001 in scientific notation.
SELECT
  COALESCE(translate(CAST(store_group AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS store_group,
  COALESCE(translate(CAST(division_nbr AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS division_nbr,
  COALESCE(translate(CAST(item_nbr AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS item_nbr,
  COALESCE(translate(CAST(model_nbr AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS model_nbr,
  COALESCE(translate(CAST(current_store_nbr AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS current_store_nbr,
  COALESCE(translate(CAST(ha_non_ha AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS ha_non_ha,
  COALESCE(translate(CAST(region AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS region,
  COALESCE(translate(CAST(district AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS district,
  COALESCE(translate(CAST(location_city_desc AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS location_city_desc,
  COALESCE(translate(CAST(store_type AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS store_type,
  COALESCE(translate(CAST(sku_nbr AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS sku_nbr,
  COALESCE(translate(CAST(sho_cost AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS sho_cost,
  COALESCE(translate(CAST(snc_uid_cd AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS snc_uid_cd,
  COALESCE(translate(CAST(IMA_brand_name AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS IMA_brand_name,
  COALESCE(translate(CAST(ecom_item_desc AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS ecom_item_desc,
  COALESCE(translate(CAST(market_data_brand_name AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS market_data_brand_name,
  COALESCE(translate(CAST(market_item_desc AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS market_item_desc,
  COALESCE(translate(CASE WHEN Current_Price_amt IS NOT NULL AND Current_Price_amt <> 0 AND abs(Current_Price_amt) < 0.001 AND CAST(Current_Price_amt AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(Current_Price_amt AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN Current_Price_amt IS NOT NULL AND Current_Price_amt <> 0 AND abs(Current_Price_amt) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(Current_Price_amt AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(Current_Price_amt AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS Current_Price_amt,
  COALESCE(translate(CASE WHEN regular_price_amt IS NOT NULL AND regular_price_amt <> 0 AND abs(regular_price_amt) < 0.001 AND CAST(regular_price_amt AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(regular_price_amt AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN regular_price_amt IS NOT NULL AND regular_price_amt <> 0 AND abs(regular_price_amt) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(regular_price_amt AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(regular_price_amt AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS regular_price_amt,
  COALESCE(translate(CASE WHEN min_market_price IS NOT NULL AND min_market_price <> 0 AND abs(min_market_price) < 0.001 AND CAST(min_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(min_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN min_market_price IS NOT NULL AND min_market_price <> 0 AND abs(min_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(min_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(min_market_price AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS min_market_price,
  COALESCE(translate(CASE WHEN avg_market_price IS NOT NULL AND avg_market_price <> 0 AND abs(avg_market_price) < 0.001 AND CAST(avg_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(avg_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN avg_market_price IS NOT NULL AND avg_market_price <> 0 AND abs(avg_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(avg_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(avg_market_price AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS avg_market_price,
  COALESCE(translate(CAST(price_comp_amazon_or_other AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_comp_amazon_or_other,
  COALESCE(translate(CAST(price_diff_SHO_vs_market AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_diff_SHO_vs_market,
  COALESCE(translate(CASE WHEN percent_off_from_market_price IS NOT NULL AND percent_off_from_market_price <> 0 AND abs(percent_off_from_market_price) < 0.001 AND CAST(percent_off_from_market_price AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(percent_off_from_market_price AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN percent_off_from_market_price IS NOT NULL AND percent_off_from_market_price <> 0 AND abs(percent_off_from_market_price) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(percent_off_from_market_price AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(percent_off_from_market_price AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS percent_off_from_market_price,
  COALESCE(translate(CAST(price_change_recommendation AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_change_recommendation,
  COALESCE(translate(CASE WHEN price_after_rules IS NOT NULL AND price_after_rules <> 0 AND abs(price_after_rules) < 0.001 AND CAST(price_after_rules AS VARCHAR) LIKE '%e%' THEN regexp_replace(regexp_replace(CAST(price_after_rules AS VARCHAR), '^(-?[0-9])\.([0-9]+)e-0*([0-9]+)$', '\1.\2E-\3'), '^(-?[0-9])e-0*([0-9]+)$', '\1.0E-\2') WHEN price_after_rules IS NOT NULL AND price_after_rules <> 0 AND abs(price_after_rules) < 0.001 THEN (SELECT p.sign || substr(p.digits, 1, 1) || '.' || CASE WHEN length(p.digits) > 1 THEN substr(p.digits, 2) ELSE '0' END || 'E-' || CAST(length(p.zeros) + 1 AS VARCHAR) FROM (SELECT unnest([regexp_extract(CAST(price_after_rules AS VARCHAR), '^(-?)0\.(0*)([1-9][0-9]*)$', ['sign', 'zeros', 'digits'])]) AS p) q) ELSE CAST(price_after_rules AS VARCHAR) END, '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_after_rules,
  COALESCE(translate(CAST(loss_value AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS loss_value,
  COALESCE(translate(CAST(adj_price_vs_cost AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS adj_price_vs_cost,
  COALESCE(translate(CAST(comments AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS comments,
  COALESCE(translate(CAST(price_match_avail AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_match_avail,
  COALESCE(translate(CAST(price_match_incart AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_match_incart,
  COALESCE(translate(CAST(price_match_url AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_match_url,
  COALESCE(translate(CAST(price_match_competetor AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS price_match_competetor,
  COALESCE(translate(CAST(item_condition AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS item_condition,
  COALESCE(translate(CAST(abt_electronics_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS abt_electronics_us_price,
  COALESCE(translate(CAST(amazon_marketplace_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS amazon_marketplace_us_price,
  COALESCE(translate(CAST(amazon_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS amazon_us_price,
  COALESCE(translate(CAST(bestbuy_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS bestbuy_us_price,
  COALESCE(translate(CAST(costco_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS costco_us_price,
  COALESCE(translate(CAST(home_depot_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS home_depot_us_price,
  COALESCE(translate(CAST(jc_penney_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS jc_penney_us_price,
  COALESCE(translate(CAST(lowes_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS lowes_us_price,
  COALESCE(translate(CAST(menards_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS menards_us_price,
  COALESCE(translate(CAST(sears_us_price AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS sears_us_price,
  COALESCE(translate(CAST(cadence_level_flg AS VARCHAR), '|' || chr(9) || chr(13) || chr(10), '    '), '') AS cadence_level_flg
FROM ({{recommendation_report}}) r
