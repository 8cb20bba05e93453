-- Totals of the whole joined history by the ten report keys.
SELECT rim.division_nbr AS DIV_NO, rim.line_nbr AS LN_NO, rim.subline_nbr AS SBL_NO, rim.class_nbr AS CLS_NO,
  rim.item_nbr AS ITM_NO, rim.sku_nbr AS SKU_NO, rim.store_nbr AS LOC_NO, rim.status_cd AS PRD_STS, rim.age_cd AS AGE_IND,
  SUM(ima.cost_amt) AS COST_AMT, SUM(rim.current_sell_price_amt) AS CUR_SLL_PRC,
  CAST(SUM(rim.on_hand_qty) AS BIGINT) AS ON_HAND, rim.item_desc AS prd_ds
FROM inventory_history rim
JOIN outlet_stores loc ON rim.store_nbr = loc.store_nbr
JOIN item_hierarchy ima ON rim.division_nbr = ima.division_nbr AND rim.item_nbr = ima.item_nbr
  AND rim.sku_nbr = ima.sku_nbr AND rim.line_nbr = ima.line_nbr AND rim.subline_nbr = ima.subline_nbr
GROUP BY ALL
