-- Units flagged, clear and undecided per division and flag.
WITH d AS ({{price_decisions}}),
f AS (
  SELECT division_nbr, snc_uid_cd, 'outlier1' AS flag, outlier1 AS v FROM d
  UNION ALL SELECT division_nbr, snc_uid_cd, 'outlier2', outlier2 FROM d
  UNION ALL SELECT division_nbr, snc_uid_cd, 'outlier3', outlier3 FROM d
  UNION ALL SELECT division_nbr, snc_uid_cd, 'outlier4', outlier4 FROM d
  UNION ALL SELECT division_nbr, snc_uid_cd, 'outlier5', outlier5 FROM d
)
SELECT division_nbr, flag,
  COUNT(DISTINCT CASE WHEN v = 1 THEN snc_uid_cd END) AS flagged,
  COUNT(DISTINCT CASE WHEN v = 0 THEN snc_uid_cd END) AS clear,
  COUNT(DISTINCT CASE WHEN v IS NULL THEN snc_uid_cd END) AS unknown
FROM f GROUP BY division_nbr, flag
