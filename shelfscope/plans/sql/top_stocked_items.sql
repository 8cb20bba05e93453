-- Top 100 items by sellable units on 2018-12-10, ties by division then item.
WITH items AS (
  SELECT division_nbr, item_nbr, CAST(SUM(on_hand_qty) AS BIGINT) AS units, COUNT(DISTINCT store_nbr) AS stores
  FROM inventory_history
  WHERE create_dt = DATE '2018-12-10' AND status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
  GROUP BY division_nbr, item_nbr
),
r AS (SELECT CAST(row_number() OVER (ORDER BY units DESC, division_nbr, item_nbr) AS INTEGER) AS rank_nbr, * FROM items)
SELECT rank_nbr, division_nbr, item_nbr, units, stores FROM r WHERE rank_nbr <= 100
