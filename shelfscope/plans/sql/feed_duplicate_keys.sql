-- Items on two or more parsed feed rows.
SELECT division_nbr, item_nbr, COUNT(*) AS feed_rows, COUNT(DISTINCT feed_line) AS distinct_lines,
  COUNT(DISTINCT final_all) AS price_values
FROM ({{_parsed_feed_lines}}) p
WHERE division_nbr IS NOT NULL AND item_nbr IS NOT NULL
GROUP BY division_nbr, item_nbr HAVING COUNT(*) >= 2
