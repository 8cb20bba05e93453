-- New price minus core cost per unit and decision.
SELECT *, price_after_rules - sho_cost AS adjusted_price_vs_cost FROM (SELECT DISTINCT snc_uid_cd, price_after_rules, sho_cost FROM ({{price_decisions}}) d) u
