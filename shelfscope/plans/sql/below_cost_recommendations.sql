-- Approved changes priced below cost, once per (unit, cost, new price).
SELECT snc_uid_cd, any_value(division_nbr) AS division_nbr, any_value(current_store_nbr) AS current_store_nbr,
  sho_cost, price_after_rules, sho_cost - price_after_rules AS below_cost
FROM ({{price_decisions}}) d
WHERE price_change_recommendation = 'Y' AND adjusted_price_vs_cost < 0
GROUP BY snc_uid_cd, sho_cost, price_after_rules
