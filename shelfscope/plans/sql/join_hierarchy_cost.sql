-- Every stock row joined to the item hierarchy on five keys.
SELECT i.division_nbr, i.item_nbr, i.sku_nbr, i.line_nbr, i.subline_nbr, i.create_dt, i.store_nbr, i.class_nbr, i.status_cd, i.age_cd, i.item_desc, i.current_sell_price_amt, i.on_hand_qty, i.load_ts, h.cost_amt
FROM inventory_history i JOIN item_hierarchy h ON i.division_nbr = h.division_nbr AND i.item_nbr = h.item_nbr AND i.sku_nbr = h.sku_nbr AND i.line_nbr = h.line_nbr AND i.subline_nbr = h.subline_nbr
