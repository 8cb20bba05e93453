-- Day-over-day quantity change per store, item and SKU, over a full calendar from each key's first day.
WITH daily AS (
  SELECT store_nbr, division_nbr, item_nbr, sku_nbr, create_dt, COALESCE(SUM(on_hand_qty), 0) AS q
  FROM inventory_history GROUP BY ALL
),
bounds AS (SELECT MAX(create_dt) AS last_day FROM inventory_history),
firsts AS (SELECT store_nbr, division_nbr, item_nbr, sku_nbr, MIN(create_dt) AS first_day FROM daily GROUP BY ALL),
cal AS (
  SELECT f.store_nbr, f.division_nbr, f.item_nbr, f.sku_nbr, CAST(g.d AS DATE) AS create_dt
  FROM firsts f, bounds b, generate_series(f.first_day, b.last_day, INTERVAL 1 DAY) AS g(d)
),
filled AS (
  SELECT c.*, COALESCE(d.q, 0) AS q FROM cal c
  LEFT JOIN daily d ON c.store_nbr = d.store_nbr AND c.division_nbr = d.division_nbr
    AND c.item_nbr = d.item_nbr AND c.sku_nbr = d.sku_nbr AND c.create_dt = d.create_dt
),
seq AS (
  SELECT *, COALESCE(LAG(q) OVER (PARTITION BY store_nbr, division_nbr, item_nbr, sku_nbr ORDER BY create_dt), 0) AS prev_q
  FROM filled
)
SELECT create_dt, store_nbr, division_nbr, item_nbr, sku_nbr, CAST(prev_q AS BIGINT) AS prev_qty,
  CAST(q AS BIGINT) AS on_hand, CAST(q - prev_q AS BIGINT) AS qty_change
FROM seq WHERE q <> prev_q
