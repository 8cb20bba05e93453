-- Listed stores without a profile, profiles of unlisted stores, and disagreeing profile rows.
WITH p AS (
  SELECT store_nbr, COUNT(*) AS profile_rows, COUNT(DISTINCT store_group) AS group_values,
    COUNT(DISTINCT (region, district, location_city_desc, store_format, store_group)) AS distinct_rows
  FROM store_profiles GROUP BY store_nbr
),
l AS (SELECT DISTINCT store_nbr FROM outlet_stores),
j AS (
  SELECT COALESCE(l.store_nbr, p.store_nbr) AS store_nbr,
    CASE WHEN p.store_nbr IS NULL THEN 'missing_profile' WHEN l.store_nbr IS NULL THEN 'unlisted'
         WHEN p.distinct_rows > 1 THEN 'conflict' END AS issue,
    COALESCE(p.profile_rows, 0) AS profile_rows, COALESCE(p.group_values, 0) AS group_values
  FROM l FULL OUTER JOIN p ON l.store_nbr = p.store_nbr
)
SELECT * FROM j WHERE issue IS NOT NULL
