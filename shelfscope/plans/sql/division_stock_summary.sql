-- Daily rows, stores, quantity and price totals per division and exact status.
SELECT create_dt, division_nbr, status_cd, COUNT(*) AS row_count, COUNT(DISTINCT store_nbr) AS stores,
  CAST(SUM(on_hand_qty) AS BIGINT) AS on_hand, SUM(current_sell_price_amt) AS price_total
FROM inventory_history GROUP BY create_dt, division_nbr, status_cd
