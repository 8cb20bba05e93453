-- Stock rows of 2018-12-10 passing status, stock and rule tests (variant A), with first and count of rules.
SELECT create_dt, store_nbr, division_nbr, line_nbr, subline_nbr, class_nbr, item_nbr, sku_nbr, status_cd,
  age_cd, item_desc, current_sell_price_amt, on_hand_qty,
  CAST(MIN(rule_nbr) AS INTEGER) AS first_rule, CAST(COUNT(*) AS INTEGER) AS rule_count
FROM ({{_rule_hits}}) h
WHERE create_dt = DATE '2018-12-10' AND status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
GROUP BY row_nbr, create_dt, store_nbr, division_nbr, line_nbr, subline_nbr, class_nbr, item_nbr, sku_nbr,
  status_cd, age_cd, item_desc, current_sell_price_amt, on_hand_qty
