-- The delivered feed read as 0x01-delimited text against the 37-column schema.
SELECT * FROM ({{feed_ingest}}) f
