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
SELECT seq AS change_seq, consumer_id, ev_at AS changed_at, old_sponsor_id, sponsor_id AS new_sponsor_id
FROM trans WHERE op IN ('I', 'U') AND sponsor_id IS DISTINCT FROM old_sponsor_id
