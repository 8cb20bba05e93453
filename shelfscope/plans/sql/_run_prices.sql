-- Each item's market price on each run day, from the latest delivery of the day.
SELECT run_dt, division_nbr, item_nbr, MIN(price) AS price FROM (
  SELECT run_dt, NULLIF(f[1], '') AS division_nbr,
    CASE WHEN length(f[2]) < 5 THEN lpad(NULLIF(f[2], ''), 5, '0') ELSE f[2] END AS item_nbr,
    CASE WHEN regexp_full_match(trim(f[13]), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(f[13]) AS DOUBLE) END AS price
  FROM (
    SELECT run_dt, string_split(feed_line, chr(1)) AS f FROM feed_deliveries d
    WHERE feed_line <> '' AND landed_ts = (SELECT MAX(landed_ts) FROM feed_deliveries n WHERE n.run_dt = d.run_dt)
  ) s
) p
WHERE division_nbr IS NOT NULL AND item_nbr IS NOT NULL AND price IS NOT NULL
GROUP BY run_dt, division_nbr, item_nbr
