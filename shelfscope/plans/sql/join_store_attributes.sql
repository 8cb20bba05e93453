-- Candidate units left-joined to every profile row of their store.
SELECT k.store_nbr, k.division_nbr, k.item_nbr, k.transaction_nbr, k.snc_uid_cd, k.line_nbr, k.subline_nbr, k.sku_nbr, k.item_desc, k.Current_Price_amt, k.regular_price_amt, k.cadence_level_flg, p.region, p.district, p.location_city_desc, p.store_format, p.store_group
FROM ({{units_without_specials}}) k LEFT JOIN store_profiles p ON k.store_nbr = p.store_nbr
