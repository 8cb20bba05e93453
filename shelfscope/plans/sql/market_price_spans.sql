-- Periods of unchanged market price per item: a price starts a span unless the run before had the same one.
WITH runs AS (SELECT run_dt, ROW_NUMBER() OVER (ORDER BY run_dt) AS n FROM (SELECT DISTINCT run_dt FROM feed_deliveries) d),
prices AS (SELECT p.*, n FROM ({{_run_prices}}) p JOIN runs USING (run_dt)),
starts AS (
  SELECT * FROM prices p WHERE NOT EXISTS (
    SELECT 1 FROM prices b WHERE b.division_nbr = p.division_nbr AND b.item_nbr = p.item_nbr AND b.n = p.n - 1 AND b.price = p.price)
),
spans AS (
  SELECT p.division_nbr, p.item_nbr, p.run_dt, p.price, MAX(s.n) AS start_n
  FROM prices p JOIN starts s ON s.division_nbr = p.division_nbr AND s.item_nbr = p.item_nbr AND s.n <= p.n
  GROUP BY ALL
)
SELECT division_nbr, item_nbr, MIN(run_dt) AS first_run_dt, MAX(run_dt) AS last_run_dt, COUNT(*) AS runs,
  ANY_VALUE(price) AS market_price,
  LAG(ANY_VALUE(price)) OVER (PARTITION BY division_nbr, item_nbr ORDER BY start_n) AS previous_price
FROM spans GROUP BY division_nbr, item_nbr, start_n
