-- Candidate units joined to every market row of their item.
SELECT k.division_nbr, k.item_nbr, k.transaction_nbr, k.snc_uid_cd, k.line_nbr, k.subline_nbr, k.store_nbr, k.sku_nbr, k.item_desc, k.Current_Price_amt, k.regular_price_amt, k.cadence_level_flg, w.manufacturer, w.product_name, w.price_match_all_items, w.final_all, w.amazon_price_match, w.avg_price, w.abt_electronics_us_price, w.amazon_marketplace_us_price, w.amazon_us_price, w.bestbuy_us_price, w.costco_us_price, w.home_depot_us_price, w.jc_penney_us_price, w.lowes_us_price, w.menards_us_price, w.sears_us_price, w.price_match_url, w.price_match_avail, w.item_condition, w.price_match_incart
FROM ({{units_without_specials}}) k JOIN market_prices w ON k.division_nbr = w.division_nbr AND k.item_nbr = w.item_nbr
