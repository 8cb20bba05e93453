-- Units passing every candidate test but the description one, per description.
SELECT item_desc, COUNT(*) AS units, COUNT(DISTINCT division_nbr) AS divisions
FROM unit_inventory
WHERE active_flg = '1' AND store_unit_type_cd = '4' AND sku_nbr = '991'
  AND division_nbr IN ('022', '025', '026', '046') AND cadence_level_flg <> '0'
  AND current_price_amt < regular_price_amt
  AND (item_desc IS NULL OR regexp_full_match(lower(item_desc), '.*ped.*'))
GROUP BY item_desc
