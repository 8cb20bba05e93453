-- Every stock row with each category rule that it meets; row_nbr tells repeated rows apart.
SELECT stock.*, rule_nbr
FROM (SELECT *, row_number() OVER () AS row_nbr FROM inventory_history) stock
JOIN ({{_category_rules}}) rules ON division_nbr = division
  AND (lines IS NULL OR list_contains(lines, line_nbr))
  AND (sublines IS NULL OR list_contains(sublines, subline_nbr))
  AND (classes IS NULL OR list_contains(classes, class_nbr))
  AND (least IS NULL OR current_sell_price_amt > least OR (current_sell_price_amt = least AND NOT above))
