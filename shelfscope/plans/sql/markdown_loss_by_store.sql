-- Loss and current price per store, each once per distinct (unit, value).
WITH r AS (
  SELECT * FROM ({{price_decisions}}) d
  WHERE price_change_recommendation = 'Y' AND store_group IN ('1', '2', 'test') AND loss_value >= 5
),
u AS (SELECT current_store_nbr, region, district, COUNT(DISTINCT snc_uid_cd) AS units FROM r GROUP BY ALL),
l AS (SELECT current_store_nbr, region, district, SUM(loss_value) AS loss_total
      FROM (SELECT DISTINCT current_store_nbr, region, district, snc_uid_cd, loss_value FROM r) x GROUP BY ALL),
c AS (SELECT current_store_nbr, region, district, SUM(Current_Price_amt) AS current_total
      FROM (SELECT DISTINCT current_store_nbr, region, district, snc_uid_cd, Current_Price_amt FROM r) x GROUP BY ALL)
SELECT u.current_store_nbr, u.region, u.district, u.units, l.loss_total, c.current_total
FROM u
JOIN l ON u.current_store_nbr IS NOT DISTINCT FROM l.current_store_nbr AND u.region IS NOT DISTINCT FROM l.region
  AND u.district IS NOT DISTINCT FROM l.district
JOIN c ON u.current_store_nbr IS NOT DISTINCT FROM c.current_store_nbr AND u.region IS NOT DISTINCT FROM c.region
  AND u.district IS NOT DISTINCT FROM c.district
