-- Clean and quarantined unit rows together, with reasons.
SELECT * FROM ({{_unit_validation_rows}}) v
