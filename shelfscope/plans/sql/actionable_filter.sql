-- Decision rows that qualify for the report.
SELECT * FROM ({{actionable_decisions}}) a
