-- Candidate units without an approved special.
SELECT * FROM ({{units_without_specials}}) u
