-- Per candidate unit: removed by a special, without model, without market row, or priced.
WITH c AS ({{repricing_candidates}}),
s AS ({{approved_specials}})
SELECT DISTINCT snc_uid_cd, division_nbr, store_nbr,
  CASE WHEN EXISTS (SELECT 1 FROM s WHERE s.division_nbr = c.division_nbr AND s.item_nbr = c.item_nbr
              AND s.plus_4_nbr = c.transaction_nbr AND s.uid_cd = c.snc_uid_cd) THEN 'special'
       WHEN NOT EXISTS (SELECT 1 FROM item_models m WHERE m.division_nbr = c.division_nbr AND m.item_nbr = c.item_nbr) THEN 'no_model'
       WHEN NOT EXISTS (SELECT 1 FROM market_prices w WHERE w.division_nbr = c.division_nbr AND w.item_nbr = c.item_nbr) THEN 'no_market'
       ELSE 'priced' END AS status
FROM c
