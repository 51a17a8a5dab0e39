WITH dim AS (
  SELECT c.consumer_id, t.consumer_type, c.status, c.sex, c.sponsor_id,
    CAST(2025 - YEAR(c.birth_date) AS INTEGER) AS age, f.first_period_id, c.country_code
  FROM consumers c
  JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id
  JOIN first_purchase f ON f.consumer_id = c.consumer_id
)
SELECT * FROM dim
