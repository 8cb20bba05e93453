-- Sellable stock of 2018-12-10 per store, item and SKU.
SELECT store_nbr, division_nbr, item_nbr, sku_nbr, CAST(SUM(on_hand_qty) AS BIGINT) AS on_hand,
  COUNT(*) AS snapshot_rows, SUM(current_sell_price_amt * on_hand_qty) AS stock_value
FROM inventory_history
WHERE create_dt = DATE '2018-12-10' AND status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
GROUP BY store_nbr, division_nbr, item_nbr, sku_nbr
