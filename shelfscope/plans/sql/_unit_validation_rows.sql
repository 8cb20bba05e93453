-- Distinct unit rows with the first failed check and copy count.
WITH d AS (SELECT *, COUNT(*) AS copies FROM unit_inventory GROUP BY ALL),
v AS (SELECT snc_uid_cd AS uid, COUNT(*) AS versions FROM d GROUP BY snc_uid_cd)
SELECT snc_uid_cd, division_nbr, item_nbr, store_nbr, transaction_nbr, sku_nbr,
  CASE WHEN division_nbr IS NULL OR NOT regexp_full_match(division_nbr, '[0-9]{3}') THEN 'bad_division'
       WHEN item_nbr IS NULL OR NOT regexp_full_match(item_nbr, '[0-9]{5}') THEN 'bad_item'
       WHEN store_nbr IS NULL OR NOT regexp_full_match(store_nbr, '[0-9]{7}') THEN 'bad_store'
       WHEN transaction_nbr IS NULL OR NOT regexp_full_match(transaction_nbr, '[0-9]{4}') THEN 'bad_transaction'
       WHEN sku_nbr IS NULL OR NOT regexp_full_match(sku_nbr, '[0-9]{3}') THEN 'bad_sku'
       WHEN current_price_amt IS NULL OR regular_price_amt IS NULL OR current_price_amt < 0 OR regular_price_amt < 0 THEN 'bad_price'
       WHEN v.versions > 1 THEN 'conflicting_uid' END AS reason,
  copies
FROM d LEFT JOIN v ON d.snc_uid_cd = v.uid
