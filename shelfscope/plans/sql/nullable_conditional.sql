-- Flag sum, new price and recommendation per decision.
SELECT DISTINCT snc_uid_cd, outlier1 + outlier2 + outlier3 + outlier4 + outlier5 AS flag_sum, price_after_rules,
  price_change_recommendation AS recommendation
FROM ({{price_decisions}}) d
