-- Quarantined feed lines with their reason, field count and copies.
WITH s AS (SELECT feed_line, string_split(feed_line, chr(1)) AS f FROM market_feed),
r AS (
  SELECT feed_line, CAST(len(f) AS INTEGER) AS fields,
    CASE WHEN feed_line = '' THEN 'empty' WHEN len(f) < 37 THEN 'short' WHEN len(f) > 37 THEN 'long'
         WHEN (f[11] <> '' AND NOT regexp_full_match(trim(f[11]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[12] <> '' AND NOT regexp_full_match(trim(f[12]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[13] <> '' AND NOT regexp_full_match(trim(f[13]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[15] <> '' AND NOT regexp_full_match(trim(f[15]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[16] <> '' AND NOT regexp_full_match(trim(f[16]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[17] <> '' AND NOT regexp_full_match(trim(f[17]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[18] <> '' AND NOT regexp_full_match(trim(f[18]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[19] <> '' AND NOT regexp_full_match(trim(f[19]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[20] <> '' AND NOT regexp_full_match(trim(f[20]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[21] <> '' AND NOT regexp_full_match(trim(f[21]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[23] <> '' AND NOT regexp_full_match(trim(f[23]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[24] <> '' AND NOT regexp_full_match(trim(f[24]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[25] <> '' AND NOT regexp_full_match(trim(f[25]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[26] <> '' AND NOT regexp_full_match(trim(f[26]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[27] <> '' AND NOT regexp_full_match(trim(f[27]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[28] <> '' AND NOT regexp_full_match(trim(f[28]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[29] <> '' AND NOT regexp_full_match(trim(f[29]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[30] <> '' AND NOT regexp_full_match(trim(f[30]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[31] <> '' AND NOT regexp_full_match(trim(f[31]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[32] <> '' AND NOT regexp_full_match(trim(f[32]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[33] <> '' AND NOT regexp_full_match(trim(f[33]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[34] <> '' AND NOT regexp_full_match(trim(f[34]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[35] <> '' AND NOT regexp_full_match(trim(f[35]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[36] <> '' AND NOT regexp_full_match(trim(f[36]), '[+-]?[0-9]+(\.[0-9]+)?')) OR (f[37] <> '' AND NOT regexp_full_match(trim(f[37]), '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'bad_number' END AS reason
  FROM s
)
SELECT feed_line, reason, CASE WHEN feed_line = '' THEN 1 ELSE any_value(fields) END AS fields, COUNT(*) AS copies
FROM r WHERE reason IS NOT NULL GROUP BY feed_line, reason
