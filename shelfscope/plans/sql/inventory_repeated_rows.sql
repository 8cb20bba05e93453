-- Inventory rows occurring more than once, with their copy count.
SELECT create_dt, store_nbr, division_nbr, line_nbr, subline_nbr, class_nbr, item_nbr, sku_nbr, status_cd,
  age_cd, item_desc, current_sell_price_amt, on_hand_qty, load_ts, COUNT(*) AS copies
FROM inventory_history GROUP BY ALL HAVING COUNT(*) >= 2
