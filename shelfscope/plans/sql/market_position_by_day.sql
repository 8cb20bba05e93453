-- Sellable stock per day and division against the market prices of the latest run on or before the day.
WITH stock AS (
  SELECT h.*, (SELECT MAX(run_dt) FROM feed_deliveries f WHERE f.run_dt <= h.create_dt) AS run_dt
  FROM inventory_history h WHERE status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
)
SELECT create_dt, s.division_nbr, s.run_dt, CAST(SUM(on_hand_qty) AS BIGINT) AS units,
  CAST(COALESCE(SUM(on_hand_qty) FILTER (WHERE compared), 0) AS BIGINT) AS compared_units,
  SUM(current_sell_price_amt * on_hand_qty) FILTER (WHERE compared) AS shelf_value,
  SUM(price * on_hand_qty) FILTER (WHERE compared) AS market_value
FROM (
  SELECT stock.*, price, price IS NOT NULL AND current_sell_price_amt IS NOT NULL AS compared
  FROM stock LEFT JOIN ({{_run_prices}}) p USING (run_dt, division_nbr, item_nbr)
) s
GROUP BY create_dt, s.division_nbr, s.run_dt
