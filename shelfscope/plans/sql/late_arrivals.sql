-- Late rows per day and how many of them pass the variant A row tests (every store listed).
WITH late AS (
  SELECT create_dt, load_ts >= CAST(create_dt + INTERVAL 2 DAY AS TIMESTAMP) AS is_late,
    CAST(load_ts AS DATE) - create_dt AS delay
  FROM inventory_history
),
eligible AS (
  SELECT create_dt, COUNT(DISTINCT row_nbr) AS n FROM ({{_rule_hits}}) h
  WHERE load_ts >= CAST(create_dt + INTERVAL 2 DAY AS TIMESTAMP)
    AND status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
  GROUP BY create_dt
)
SELECT create_dt, COUNT(*) AS total_rows, COUNT(*) FILTER (WHERE is_late) AS late_rows,
  COALESCE(ANY_VALUE(n), 0) AS late_eligible, CAST(MAX(delay) AS INTEGER) AS max_delay_days
FROM late LEFT JOIN eligible USING (create_dt) GROUP BY create_dt
