-- Candidate units left-joined to every hierarchy row of their item, for the brand.
SELECT k.division_nbr, k.item_nbr, k.transaction_nbr, k.snc_uid_cd, k.line_nbr, k.subline_nbr, k.store_nbr, k.sku_nbr, k.item_desc, k.Current_Price_amt, k.regular_price_amt, k.cadence_level_flg, h.brand_nm
FROM ({{units_without_specials}}) k LEFT JOIN item_hierarchy h ON k.division_nbr = h.division_nbr AND k.item_nbr = h.item_nbr
