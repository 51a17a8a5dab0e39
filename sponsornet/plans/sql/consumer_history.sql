WITH changes AS (SELECT DISTINCT ON (change_seq) * FROM consumer_updates ORDER BY change_seq),
events AS (
  SELECT consumer_id, enrolled_at AS ev_at, CAST(-1 AS BIGINT) AS seq, 'S' AS op, consumer_type_id, sponsor_id, status, country_code
  FROM consumers
  UNION ALL
  SELECT consumer_id, changed_at, change_seq, op, consumer_type_id, sponsor_id, status, country_code FROM changes
),
hist AS (
  SELECT consumer_id, ev_at AS valid_from, LEAD(ev_at) OVER (PARTITION BY consumer_id ORDER BY ev_at, seq) AS valid_to,
    op, seq, consumer_type_id, sponsor_id, status, country_code
  FROM events
),
history AS (
  SELECT consumer_id, CAST(ROW_NUMBER() OVER (PARTITION BY consumer_id ORDER BY valid_from, seq) AS INTEGER) AS version,
    valid_from, valid_to, consumer_type_id, sponsor_id, status, country_code
  FROM hist WHERE op <> 'D'
)
SELECT * FROM history
