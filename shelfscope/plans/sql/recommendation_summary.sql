-- Decision counts and loss by store group, division and recommendation.
SELECT store_group, division_nbr, price_change_recommendation, COUNT(*) AS decision_rows,
  COUNT(DISTINCT snc_uid_cd) AS units, SUM(loss_value) AS loss_total
FROM ({{price_decisions}}) d
GROUP BY store_group, division_nbr, price_change_recommendation
