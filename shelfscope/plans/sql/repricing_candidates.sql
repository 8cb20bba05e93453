-- Candidate units, prices in dollars; repeated rows stay repeated.
SELECT snc_uid_cd, division_nbr, item_nbr, line_nbr, subline_nbr, store_nbr, sku_nbr, transaction_nbr, item_desc,
       CAST(current_price_amt AS DOUBLE) / 100 AS Current_Price_amt,
       CAST(regular_price_amt AS DOUBLE) / 100 AS regular_price_amt, cadence_level_flg
FROM unit_inventory
WHERE active_flg = '1' AND store_unit_type_cd = '4' AND sku_nbr = '991'
  AND division_nbr IN ('022', '025', '026', '046') AND cadence_level_flg <> '0'
  AND current_price_amt < regular_price_amt
  AND NOT regexp_full_match(lower(item_desc), '.*ped.*')
