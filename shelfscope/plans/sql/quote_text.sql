-- Quoted city and descriptions of actionable decisions.
SELECT DISTINCT snc_uid_cd, '"' || location_city_desc || '"' AS location_city_desc,
  '"' || ecom_item_desc || '"' AS ecom_item_desc, '"' || market_item_desc || '"' AS market_item_desc
FROM (SELECT * FROM ({{decisions_text_readback}}) d
  WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5) a
