-- Price cuts with the units sold around them, from a calendar that holds every day of every item.
WITH daily AS (
  SELECT store_nbr, division_nbr, item_nbr, sku_nbr, create_dt,
    MIN(current_sell_price_amt) FILTER (WHERE current_sell_price_amt > 0) AS price, COALESCE(SUM(on_hand_qty), 0) AS stock
  FROM inventory_history GROUP BY ALL
),
days AS (SELECT CAST(UNNEST(generate_series(MIN(create_dt), MAX(create_dt), INTERVAL 1 DAY)) AS DATE) AS create_dt FROM inventory_history),
calendar AS (
  SELECT k.*, create_dt, price, COALESCE(stock, 0) AS stock
  FROM (SELECT DISTINCT store_nbr, division_nbr, item_nbr, sku_nbr FROM daily) k CROSS JOIN days
  LEFT JOIN daily USING (store_nbr, division_nbr, item_nbr, sku_nbr, create_dt)
),
sales AS (
  SELECT *, GREATEST(COALESCE(LAG(stock) OVER w, 0) - stock, 0) AS sold,
    LAST_VALUE(price IGNORE NULLS) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS old_price
  FROM calendar WINDOW w AS (PARTITION BY store_nbr, division_nbr, item_nbr, sku_nbr ORDER BY create_dt)
)
SELECT create_dt, store_nbr, division_nbr, item_nbr, sku_nbr, old_price, price AS new_price,
  CAST(sold_before AS BIGINT) AS sold_before, CAST(sold_after AS BIGINT) AS sold_after
FROM (
  SELECT *, COALESCE(SUM(sold) OVER (w ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING), 0) AS sold_before,
    SUM(sold) OVER (w ROWS BETWEEN CURRENT ROW AND 6 FOLLOWING) AS sold_after
  FROM sales WINDOW w AS (PARTITION BY store_nbr, division_nbr, item_nbr, sku_nbr ORDER BY create_dt)
) s WHERE price < old_price
