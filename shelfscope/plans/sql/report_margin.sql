-- The report's margins over the largest cost.
SELECT snc_uid_cd, price_after_rules, sho_cost, price_diff_SHO_vs_market, adj_price_vs_cost FROM ({{recommendation_report}}) r
