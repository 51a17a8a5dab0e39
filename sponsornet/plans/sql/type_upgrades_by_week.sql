WITH changes AS (SELECT DISTINCT ON (change_seq) * FROM consumer_updates ORDER BY change_seq),
events AS (
  SELECT consumer_id, enrolled_at AS ev_at, CAST(-1 AS BIGINT) AS seq, 'S' AS op, consumer_type_id, sponsor_id, status, country_code
  FROM consumers
  UNION ALL
  SELECT consumer_id, changed_at, change_seq, op, consumer_type_id, sponsor_id, status, country_code FROM changes
),
trans AS (
  SELECT consumer_id, ev_at, seq, op, sponsor_id, consumer_type_id,
    CASE WHEN LAG(op) OVER o = 'D' THEN NULL ELSE LAG(sponsor_id) OVER o END AS old_sponsor_id,
    CASE WHEN LAG(op) OVER o = 'D' THEN NULL ELSE LAG(consumer_type_id) OVER o END AS old_type_id
  FROM events WINDOW o AS (PARTITION BY consumer_id ORDER BY ev_at, seq)
)
SELECT wk.period_id, f.consumer_type AS from_type, t.consumer_type AS to_type, COUNT(*) AS changes
FROM trans x
JOIN periods wk ON wk.period_type_id = 10 AND wk.start_date <= x.ev_at AND x.ev_at < wk.end_date + INTERVAL 1 DAY
LEFT JOIN consumer_types f ON f.consumer_type_id = x.old_type_id
LEFT JOIN consumer_types t ON t.consumer_type_id = x.consumer_type_id
WHERE x.op = 'U' AND x.consumer_type_id IS DISTINCT FROM x.old_type_id
GROUP BY ALL
