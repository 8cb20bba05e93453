-- Recommendation per unit, flags and new price.
SELECT DISTINCT snc_uid_cd, outlier1, outlier2, outlier3, outlier4, outlier5, price_after_rules, price_change_recommendation FROM ({{price_decisions}}) d
