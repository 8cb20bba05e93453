-- Reported changes per tier: units, loss once per distinct (unit, loss), average new price over report rows.
WITH r AS (SELECT * FROM ({{recommendation_report}}) x),
tr AS (
  SELECT *, CASE
      WHEN store_group IN ('1', '2') AND division_nbr IN ('022', '026', '046') THEN 1
      WHEN store_group = 'test' AND min_market_price < 1000 THEN 2
      WHEN store_group = 'test' AND min_market_price >= 1000 AND min_market_price <= 2000 THEN 3
      ELSE 4 END AS tier
  FROM r
)
SELECT CAST(tier AS INTEGER) AS tier, COUNT(DISTINCT snc_uid_cd) AS units,
  (SELECT SUM(CAST(l.loss_value AS DOUBLE)) FROM (SELECT DISTINCT tier AS t, snc_uid_cd, loss_value FROM tr) l WHERE l.t = tr.tier) AS loss_total,
  AVG(price_after_rules) AS avg_new_price
FROM tr GROUP BY tier
