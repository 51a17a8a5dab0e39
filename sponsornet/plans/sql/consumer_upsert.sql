WITH changes AS (SELECT DISTINCT ON (change_seq) * FROM consumer_updates ORDER BY change_seq),
last_change AS (
  SELECT * FROM changes
  QUALIFY ROW_NUMBER() OVER (PARTITION BY consumer_id ORDER BY changed_at DESC, change_seq DESC) = 1
)
SELECT c.consumer_id, c.consumer_type_id, c.sponsor_id, c.status, c.sex, c.birth_date, c.country_code, c.enrolled_at
FROM consumers c WHERE c.consumer_id NOT IN (SELECT consumer_id FROM last_change)
UNION ALL
SELECT l.consumer_id, l.consumer_type_id, l.sponsor_id, l.status, c.sex, c.birth_date, l.country_code, c.enrolled_at
FROM last_change l LEFT JOIN consumers c ON c.consumer_id = l.consumer_id
WHERE l.op <> 'D'
