-- Candidate units joined to every model row of their item.
SELECT k.division_nbr, k.item_nbr, k.transaction_nbr, k.snc_uid_cd, k.line_nbr, k.subline_nbr, k.store_nbr, k.sku_nbr, k.item_desc, k.Current_Price_amt, k.regular_price_amt, k.cadence_level_flg, m.model_nbr
FROM ({{units_without_specials}}) k JOIN item_models m ON k.division_nbr = m.division_nbr AND k.item_nbr = m.item_nbr
