-- Quantity on hand and listed units of each item in a store, where they differ.
SELECT store_nbr, division_nbr, item_nbr, CASE WHEN on_hand > listed THEN 'not_listed' ELSE 'no_stock' END AS issue,
  CAST(on_hand AS BIGINT) AS on_hand, CAST(listed AS BIGINT) AS listed, CAST(on_hand - listed AS BIGINT) AS gap
FROM (
  SELECT store_nbr, division_nbr, item_nbr, COALESCE(on_hand, 0) AS on_hand, COALESCE(listed, 0) AS listed
  FROM (
    SELECT store_nbr, division_nbr, item_nbr, SUM(on_hand_qty) AS on_hand FROM (SELECT DISTINCT * FROM inventory_history) h
    WHERE create_dt = DATE '2018-12-10' AND status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0 GROUP BY ALL
  ) s FULL JOIN (
    SELECT store_nbr, division_nbr, item_nbr, COUNT(DISTINCT snc_uid_cd) AS listed FROM unit_inventory
    WHERE active_flg = '1' GROUP BY ALL
  ) u USING (store_nbr, division_nbr, item_nbr)
) b WHERE on_hand <> listed
