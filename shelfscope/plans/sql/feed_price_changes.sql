-- Items added, dropped or re-priced in the feed against the snapshot (item padded to 5 on both sides).
WITH n AS (
  SELECT division_nbr, CASE WHEN length(item_nbr) >= 5 THEN item_nbr ELSE lpad(item_nbr, 5, '0') END AS item_nbr,
    MIN(final_all) AS low FROM ({{_parsed_feed}}) p GROUP BY ALL
),
o AS (
  SELECT division_nbr, CASE WHEN length(item_nbr) >= 5 THEN item_nbr ELSE lpad(item_nbr, 5, '0') END AS item_nbr,
    MIN(final_all) AS low FROM market_prices GROUP BY ALL
),
j AS (
  SELECT COALESCE(n.division_nbr, o.division_nbr) AS division_nbr, COALESCE(n.item_nbr, o.item_nbr) AS item_nbr,
    CASE WHEN o.item_nbr IS NULL AND NOT EXISTS (SELECT 1 FROM o o2 WHERE o2.division_nbr IS NOT DISTINCT FROM n.division_nbr AND o2.item_nbr IS NOT DISTINCT FROM n.item_nbr) THEN 'added'
         WHEN n.item_nbr IS NULL AND NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.division_nbr IS NOT DISTINCT FROM o.division_nbr AND n2.item_nbr IS NOT DISTINCT FROM o.item_nbr) THEN 'dropped'
         WHEN o.low IS DISTINCT FROM n.low THEN 'changed' END AS change_kind,
    o.low AS old_min, n.low AS new_min
  FROM n FULL OUTER JOIN o ON n.division_nbr IS NOT DISTINCT FROM o.division_nbr AND n.item_nbr IS NOT DISTINCT FROM o.item_nbr
)
SELECT * FROM j WHERE change_kind IS NOT NULL
