-- Stores of candidate units with no profile, or only profiles without a store group.
WITH c AS (SELECT store_nbr, COUNT(*) AS units FROM ({{repricing_candidates}}) x GROUP BY store_nbr),
p AS (SELECT store_nbr, COUNT(store_group) AS g FROM store_profiles GROUP BY store_nbr)
SELECT c.store_nbr, CASE WHEN p.store_nbr IS NULL THEN 'no_profile' ELSE 'no_group' END AS reason, c.units
FROM c LEFT JOIN p ON c.store_nbr = p.store_nbr
WHERE p.store_nbr IS NULL OR p.g = 0
