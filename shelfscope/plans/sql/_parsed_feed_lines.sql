-- Feed lines split on 0x01 and typed by position; keeps the original line.
SELECT feed_line,
  NULLIF(f[1], '') AS "division_nbr",
  NULLIF(f[2], '') AS "item_nbr",
  NULLIF(f[3], '') AS "div_item",
  NULLIF(f[4], '') AS "manufacturer",
  NULLIF(f[5], '') AS "product_name",
  NULLIF(f[6], '') AS "sku",
  NULLIF(f[7], '') AS "price_match_all_items",
  NULLIF(f[8], '') AS "price_match_url",
  NULLIF(f[9], '') AS "price_match_avail",
  NULLIF(f[10], '') AS "price_match_incart",
  CASE WHEN regexp_full_match(trim(NULLIF(f[11], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[11], '')) AS DOUBLE) END AS "min_max_diff_pct",
  CASE WHEN regexp_full_match(trim(NULLIF(f[12], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[12], '')) AS DOUBLE) END AS "amazon_price_match",
  CASE WHEN regexp_full_match(trim(NULLIF(f[13], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[13], '')) AS DOUBLE) END AS "final_all",
  NULLIF(f[14], '') AS "item_condition",
  CASE WHEN regexp_full_match(trim(NULLIF(f[15], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[15], '')) AS DOUBLE) END AS "min2_min1_delta_pct",
  CASE WHEN regexp_full_match(trim(NULLIF(f[16], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[16], '')) AS DOUBLE) END AS "avg_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[17], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[17], '')) AS DOUBLE) END AS "final1",
  CASE WHEN regexp_full_match(trim(NULLIF(f[18], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[18], '')) AS DOUBLE) END AS "final_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[19], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[19], '')) AS DOUBLE) END AS "min1",
  CASE WHEN regexp_full_match(trim(NULLIF(f[20], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[20], '')) AS DOUBLE) END AS "min2",
  CASE WHEN regexp_full_match(trim(NULLIF(f[21], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[21], '')) AS DOUBLE) END AS "min2_min1",
  NULLIF(f[22], '') AS "blank2",
  CASE WHEN regexp_full_match(trim(NULLIF(f[23], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[23], '')) AS DOUBLE) END AS "max_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[24], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[24], '')) AS DOUBLE) END AS "count",
  CASE WHEN regexp_full_match(trim(NULLIF(f[25], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[25], '')) AS DOUBLE) END AS "avg_min_min1",
  CASE WHEN regexp_full_match(trim(NULLIF(f[26], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[26], '')) AS DOUBLE) END AS "avg_div_min1",
  CASE WHEN regexp_full_match(trim(NULLIF(f[27], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[27], '')) AS DOUBLE) END AS "abt_electronics_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[28], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[28], '')) AS DOUBLE) END AS "amazon_marketplace_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[29], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[29], '')) AS DOUBLE) END AS "amazon_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[30], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[30], '')) AS DOUBLE) END AS "ashley_furniture",
  CASE WHEN regexp_full_match(trim(NULLIF(f[31], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[31], '')) AS DOUBLE) END AS "bestbuy_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[32], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[32], '')) AS DOUBLE) END AS "costco_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[33], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[33], '')) AS DOUBLE) END AS "home_depot_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[34], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[34], '')) AS DOUBLE) END AS "jc_penney_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[35], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[35], '')) AS DOUBLE) END AS "lowes_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[36], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[36], '')) AS DOUBLE) END AS "menards_us_price",
  CASE WHEN regexp_full_match(trim(NULLIF(f[37], '')), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(trim(NULLIF(f[37], '')) AS DOUBLE) END AS "sears_us_price"
FROM (SELECT feed_line, string_split(feed_line, chr(1)) AS f FROM market_feed WHERE feed_line <> '') s
