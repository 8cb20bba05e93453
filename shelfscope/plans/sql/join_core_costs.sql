-- Candidate units left-joined to every cost row of their item.
SELECT k.division_nbr, k.item_nbr, k.transaction_nbr, k.snc_uid_cd, k.line_nbr, k.subline_nbr, k.store_nbr, k.sku_nbr, k.item_desc, k.Current_Price_amt, k.regular_price_amt, k.cadence_level_flg, c.core_cost
FROM ({{units_without_specials}}) k LEFT JOIN core_costs c ON k.division_nbr = c.division_nbr AND k.item_nbr = c.item_nbr
