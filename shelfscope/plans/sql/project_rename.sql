-- The 23 market columns kept by the pricing dataflow, renamed.
SELECT division_nbr, item_nbr, div_item, manufacturer, product_name AS market_item_desc, price_match_all_items,
  final_all, amazon_price_match AS amazon_or_other, avg_price, abt_electronics_us_price, amazon_marketplace_us_price,
  amazon_us_price, bestbuy_us_price, costco_us_price, home_depot_us_price, jc_penney_us_price, lowes_us_price,
  menards_us_price, sears_us_price, price_match_url, price_match_avail, item_condition, price_match_incart
FROM market_prices
