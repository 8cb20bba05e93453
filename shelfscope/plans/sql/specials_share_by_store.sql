-- Candidate units per store and the share an approved special removes.
WITH c AS ({{repricing_candidates}}),
s AS ({{approved_specials}}),
m AS (
  SELECT c.store_nbr, EXISTS (SELECT 1 FROM s WHERE s.division_nbr = c.division_nbr AND s.item_nbr = c.item_nbr
    AND s.plus_4_nbr = c.transaction_nbr AND s.uid_cd = c.snc_uid_cd) AS removed
  FROM c
)
SELECT store_nbr, COUNT(*) AS candidate_units, CAST(SUM(CASE WHEN removed THEN 1 ELSE 0 END) AS BIGINT) AS removed_units,
  CAST(SUM(CASE WHEN removed THEN 1 ELSE 0 END) AS DOUBLE) / COUNT(*) AS removed_share
FROM m GROUP BY store_nbr
