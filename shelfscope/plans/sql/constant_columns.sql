-- Candidate units with the decision table's constant columns.
SELECT *, 'HA' AS ha_non_ha, '' AS comments FROM ({{repricing_candidates}}) c
