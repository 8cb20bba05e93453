-- The catalog table declared over the delivered feed text.
SELECT * FROM ({{feed_ingest}}) f
