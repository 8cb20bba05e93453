-- Approved specials matching no unit of the snapshot.
WITH s AS ({{approved_specials}})
SELECT s.special_id, s.division_nbr, s.item_nbr, s.plus_4_nbr, s.uid_cd,
  CASE WHEN s.uid_cd IS NULL OR NOT EXISTS (SELECT 1 FROM unit_inventory u WHERE u.snc_uid_cd = s.uid_cd)
       THEN 'uid_unknown' ELSE 'keys_differ' END AS reason
FROM s
WHERE NOT EXISTS (SELECT 1 FROM unit_inventory u WHERE u.division_nbr = s.division_nbr AND u.item_nbr = s.item_nbr
  AND u.transaction_nbr = s.plus_4_nbr AND u.snc_uid_cd = s.uid_cd)
