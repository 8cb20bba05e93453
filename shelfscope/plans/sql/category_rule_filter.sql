-- Stock rows meeting at least one variant A category rule.
SELECT * EXCLUDE (row_nbr) FROM (SELECT DISTINCT * EXCLUDE (rule_nbr) FROM ({{_rule_hits}}) h) d
