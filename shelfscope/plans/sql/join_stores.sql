-- Every stock row joined to the store table (a listed store's copies multiply its rows).
SELECT i.store_nbr, i.create_dt, i.division_nbr, i.line_nbr, i.subline_nbr, i.class_nbr, i.item_nbr, i.sku_nbr, i.status_cd, i.age_cd, i.item_desc, i.current_sell_price_amt, i.on_hand_qty, i.load_ts
FROM inventory_history i JOIN outlet_stores s ON i.store_nbr = s.store_nbr
