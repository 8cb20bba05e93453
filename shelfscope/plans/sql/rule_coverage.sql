-- Rows and units each rule matches per day among sellable stock at listed stores.
SELECT create_dt, CAST(rule_nbr AS INTEGER) AS rule_nbr, COUNT(*) AS matched_rows,
  CAST(SUM(on_hand_qty) AS BIGINT) AS matched_qty, COUNT(*) FILTER (WHERE n = 1) AS only_rule_rows
FROM (
  SELECT *, COUNT(*) OVER (PARTITION BY row_nbr) AS n FROM ({{_rule_hits}}) h
  WHERE status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
) m
GROUP BY create_dt, rule_nbr
