-- Store numbers of each list that the store table does not know, that repeat, or whose store is closed.
SELECT * FROM (
  SELECT list_nm, store_nbr,
    CASE WHEN store_rows = 0 THEN 'unknown' WHEN listed > 1 THEN 'repeated' WHEN closed THEN 'closed' END AS issue,
    listed, store_rows
  FROM (
    SELECT list_nm, l.store_nbr, COUNT(*) AS listed,
      (SELECT COUNT(*) FROM outlet_stores s WHERE s.store_nbr = l.store_nbr) AS store_rows,
      EXISTS (SELECT 1 FROM outlet_stores s WHERE s.store_nbr = l.store_nbr AND s.status_cd = 'CLOSED') AS closed
    FROM store_lists l GROUP BY list_nm, l.store_nbr
  ) c
) i WHERE issue IS NOT NULL
