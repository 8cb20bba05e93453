-- Competitor prices, loss and cadence of actionable decisions as text, '-' where missing.
SELECT DISTINCT snc_uid_cd, COALESCE(CAST(abt_electronics_us_price AS VARCHAR), '-') AS abt_electronics_us_price, COALESCE(CAST(amazon_marketplace_us_price AS VARCHAR), '-') AS amazon_marketplace_us_price, COALESCE(CAST(amazon_us_price AS VARCHAR), '-') AS amazon_us_price, COALESCE(CAST(bestbuy_us_price AS VARCHAR), '-') AS bestbuy_us_price, COALESCE(CAST(costco_us_price AS VARCHAR), '-') AS costco_us_price, COALESCE(CAST(home_depot_us_price AS VARCHAR), '-') AS home_depot_us_price, COALESCE(CAST(jc_penney_us_price AS VARCHAR), '-') AS jc_penney_us_price, COALESCE(CAST(lowes_us_price AS VARCHAR), '-') AS lowes_us_price, COALESCE(CAST(menards_us_price AS VARCHAR), '-') AS menards_us_price, COALESCE(CAST(sears_us_price AS VARCHAR), '-') AS sears_us_price, COALESCE(CAST(loss_value AS VARCHAR), '-') AS loss_value, COALESCE(CAST(cadence_level_flg AS VARCHAR), '-') AS cadence_level_flg
FROM (SELECT * FROM ({{decisions_text_readback}}) d
  WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5) a
