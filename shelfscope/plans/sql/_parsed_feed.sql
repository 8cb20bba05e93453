-- The delivered feed parsed into the 37 market columns, one row per non-empty line.
SELECT * EXCLUDE (feed_line) FROM ({{_parsed_feed_lines}}) p
