-- The stored market snapshot: the delivered feed parsed into the 37 market columns.
SELECT * FROM ({{_parsed_feed}}) p
