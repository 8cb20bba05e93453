-- Candidates that no approved special removes, once per candidate row.
SELECT c.* FROM ({{repricing_candidates}}) c
WHERE NOT EXISTS (
  SELECT 1 FROM ({{approved_specials}}) s
  WHERE s.division_nbr = c.division_nbr AND s.item_nbr = c.item_nbr
    AND s.plus_4_nbr = c.transaction_nbr AND s.uid_cd = c.snc_uid_cd
)
