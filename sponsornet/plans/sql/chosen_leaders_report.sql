WITH RECURSIVE weeks AS (
  SELECT period_id, start_date, end_date FROM periods
  WHERE period_type_id = 10 AND start_date >= DATE '2024-01-02' AND end_date < DATE '2024-10-01'
),
billed AS (
  SELECT o.*, w.period_id
  FROM sales_orders o
  JOIN weeks w ON w.start_date <= o.order_ts AND o.order_ts < w.end_date + INTERVAL 1 DAY
  WHERE o.status_id IN (7, 8, 9) AND o.order_flag <> 0
),
rated AS (
  SELECT b.*, r.avg_rate,
    -- dollars at 16 decimals, rounded half away from zero, as an exact integer
    (2 * CAST(b.total_price * 100 AS HUGEINT) * CAST('100000000000000000000' AS HUGEINT)
       + SIGN(b.total_price) * CAST(r.avg_rate * 1000000 AS HUGEINT))
      // (2 * CAST(r.avg_rate * 1000000 AS HUGEINT)) AS usd16
  FROM billed b
  JOIN fx_rates r ON r.period_id = b.period_id AND r.currency_code = b.currency_code
),
activity AS (
  SELECT country_code, period_id, consumer_id,
    CAST(SUM(order_flag) AS BIGINT) AS order_count,
    CAST(CAST(((2 * SUM(usd16) + SIGN(SUM(usd16)) * CAST(10000000000000 AS HUGEINT))
               // CAST(20000000000000 AS HUGEINT)) AS DECIMAL(38,0)) * CAST(0.001 AS DECIMAL(4,3)) AS DECIMAL(18,3)) AS sales_usd,
    CAST(SUM(total_volume) AS BIGINT) AS personal_volume
  FROM rated GROUP BY country_code, period_id, consumer_id
),
dim AS (
  SELECT c.consumer_id, t.consumer_type, c.status, c.sex, c.sponsor_id,
    CAST(2024 - YEAR(c.birth_date) AS INTEGER) AS age, f.first_period_id, c.country_code
  FROM consumers c
  JOIN consumer_types t ON t.consumer_type_id = c.consumer_type_id
  JOIN first_purchase f ON f.consumer_id = c.consumer_id
),
labelled AS (
  SELECT a.*, d.consumer_type, d.sponsor_id,
    CASE WHEN a.period_id = d.first_period_id THEN 'Nuevo' ELSE 'Recompra' END AS sale_type
  FROM activity a LEFT JOIN dim d ON d.consumer_id = a.consumer_id
),
classified AS (
  SELECT * FROM labelled WHERE sponsor_id IS NOT NULL
),
leaders AS (
  SELECT DISTINCT customerid AS leader_id FROM leader_report
  WHERE customerid IN (SELECT consumer_id FROM dim) AND customerid IN (1001, 1002, 1003)
),
edges AS (
  SELECT DISTINCT consumer_id AS node, sponsor_id AS parent FROM dim
  WHERE consumer_type = 'Distribuidor' AND sponsor_id IS NOT NULL
),
walk(leader_id, level, member_id, path) AS (
  SELECT leader_id, 0, leader_id, [leader_id] FROM leaders
  UNION ALL
  SELECT w.leader_id, w.level + 1, e.node, list_append(w.path, e.node)
  FROM walk w JOIN edges e ON e.parent = w.member_id
  WHERE NOT list_contains(w.path, e.node)
),
closure AS (
  SELECT leader_id, CAST(MIN(level) AS INTEGER) AS level, member_id FROM walk GROUP BY leader_id, member_id
),
metrics AS (
  SELECT c.leader_id, s.period_id, s.consumer_type, s.sale_type,
    CAST(SUM(COALESCE(s.personal_volume, 0)) AS BIGINT) AS network_volume, COUNT(*) AS network_count
  FROM closure c JOIN classified s ON s.sponsor_id = c.member_id
  WHERE s.consumer_type IS NOT NULL AND NOT (s.consumer_type = 'Cliente' AND s.sponsor_id = c.leader_id)
  GROUP BY c.leader_id, s.period_id, s.consumer_type, s.sale_type
),
wide AS (
  SELECT period_id, leader_id,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Distribuidor' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_count_distribuidor_nuevo,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Distribuidor' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_count_distribuidor_recompra,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Cliente' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_count_cliente_nuevo,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Cliente' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_count_cliente_recompra,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Preferente' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_count_preferente_nuevo,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Preferente' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_count_preferente_recompra,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Empresa' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_count_empresa_nuevo,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Empresa' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_count_empresa_recompra,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Colaborador' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_count_colaborador_nuevo,
  CAST(COALESCE(SUM(network_count) FILTER (WHERE consumer_type = 'Colaborador' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_count_colaborador_recompra,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Distribuidor' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_volume_distribuidor_nuevo,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Distribuidor' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_volume_distribuidor_recompra,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Cliente' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_volume_cliente_nuevo,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Cliente' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_volume_cliente_recompra,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Preferente' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_volume_preferente_nuevo,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Preferente' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_volume_preferente_recompra,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Empresa' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_volume_empresa_nuevo,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Empresa' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_volume_empresa_recompra,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Colaborador' AND sale_type = 'Nuevo'), 0) AS BIGINT) AS network_volume_colaborador_nuevo,
  CAST(COALESCE(SUM(network_volume) FILTER (WHERE consumer_type = 'Colaborador' AND sale_type = 'Recompra'), 0) AS BIGINT) AS network_volume_colaborador_recompra
  FROM metrics GROUP BY period_id, leader_id
),
profile AS (
  SELECT r.periodid AS period_id, r.period_description, r.customerid AS leader_id,
    upper(replace(r.name, 'ß', 'ss')) AS name, d.age, d.sex, d.country_code,
    r.rank_title, r.paid_rank, r.title_since
  FROM leader_report r JOIN dim d ON d.consumer_id = r.customerid
)
SELECT p.*, w.network_count_distribuidor_nuevo, w.network_count_distribuidor_recompra, w.network_count_cliente_nuevo, w.network_count_cliente_recompra, w.network_count_preferente_nuevo, w.network_count_preferente_recompra, w.network_count_empresa_nuevo, w.network_count_empresa_recompra, w.network_count_colaborador_nuevo, w.network_count_colaborador_recompra, w.network_volume_distribuidor_nuevo, w.network_volume_distribuidor_recompra, w.network_volume_cliente_nuevo, w.network_volume_cliente_recompra, w.network_volume_preferente_nuevo, w.network_volume_preferente_recompra, w.network_volume_empresa_nuevo, w.network_volume_empresa_recompra, w.network_volume_colaborador_nuevo, w.network_volume_colaborador_recompra
FROM profile p JOIN wide w ON w.period_id = p.period_id AND w.leader_id = p.leader_id
