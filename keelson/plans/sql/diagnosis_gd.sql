WITH RECURSIVE parts AS (
  SELECT line_id, line, string_split(line, chr(9)) AS p FROM diagnosis_lines
),
parsed AS (SELECT line_id, CASE WHEN (CASE WHEN line = '' THEN 1 ELSE len(p) END) < 8 THEN 'short' WHEN (CASE WHEN regexp_full_match(replace(p[1], ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(p[1], ',', '.') AS DOUBLE) END) IS NULL THEN 'field_0' WHEN (CASE p[2] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_1' WHEN (CASE p[3] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_2' WHEN (CASE p[4] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_3' WHEN (CASE p[5] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_4' WHEN (CASE p[6] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_5' WHEN (CASE p[7] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_6' WHEN (CASE p[8] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_7' ELSE 'ok' END AS status, p, line FROM parts),
prepared AS (SELECT line_id, status, CASE WHEN status = 'ok' THEN (CASE p[8] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS label,
  CASE WHEN status = 'ok' THEN CASE WHEN regexp_full_match(replace(p[1], ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(p[1], ',', '.') AS DOUBLE) END END AS temperature,
  CASE WHEN status = 'ok' THEN (CASE p[2] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS nausea,
  CASE WHEN status = 'ok' THEN (CASE p[3] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS lumbar_pain,
  CASE WHEN status = 'ok' THEN (CASE p[4] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS urine_pushing,
  CASE WHEN status = 'ok' THEN (CASE p[5] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS micturition_pain,
  CASE WHEN status = 'ok' THEN (CASE p[6] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS burning
FROM parsed),
valid AS (SELECT * FROM prepared WHERE status = 'ok'),
dg_runs AS (
  SELECT 1 AS run, 'logistic' AS loss, 'l2' AS penalty, 0.00001::DOUBLE AS reg, 100 AS horizon
),
dg_rows AS (
  SELECT label, temperature, nausea, lumbar_pain, urine_pushing, micturition_pain, burning FROM valid WHERE ('0x' || substr(md5('11:' || line_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8
),
dg_gd(run, loss, penalty, reg, horizon, t, stopped, w0, w1, w2, w3, w4, w5) AS (
  SELECT run, loss, penalty, reg, horizon, 0, false, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM dg_runs
  UNION ALL
  SELECT run, loss, penalty, reg, horizon, t,
    t >= 2 AND sqrt((w0 - o0) * (w0 - o0) + (w1 - o1) * (w1 - o1) + (w2 - o2) * (w2 - o2) + (w3 - o3) * (w3 - o3) + (w4 - o4) * (w4 - o4) + (w5 - o5) * (w5 - o5)) < 0.001 * greatest(sqrt(w0 * w0 + w1 * w1 + w2 * w2 + w3 * w3 + w4 * w4 + w5 * w5), 1.0) AS stopped,
    w0, w1, w2, w3, w4, w5
  FROM (
    SELECT run, loss, penalty, reg, horizon, t, o0, o1, o2, o3, o4, o5,
      CASE WHEN penalty = 'l2' THEN o0 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a0 ELSE sign((o0 - (1.0 / sqrt(t)) * a0)) * greatest(0.0, abs((o0 - (1.0 / sqrt(t)) * a0)) - (1.0 / sqrt(t)) * reg) END AS w0, CASE WHEN penalty = 'l2' THEN o1 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a1 ELSE sign((o1 - (1.0 / sqrt(t)) * a1)) * greatest(0.0, abs((o1 - (1.0 / sqrt(t)) * a1)) - (1.0 / sqrt(t)) * reg) END AS w1, CASE WHEN penalty = 'l2' THEN o2 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a2 ELSE sign((o2 - (1.0 / sqrt(t)) * a2)) * greatest(0.0, abs((o2 - (1.0 / sqrt(t)) * a2)) - (1.0 / sqrt(t)) * reg) END AS w2, CASE WHEN penalty = 'l2' THEN o3 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a3 ELSE sign((o3 - (1.0 / sqrt(t)) * a3)) * greatest(0.0, abs((o3 - (1.0 / sqrt(t)) * a3)) - (1.0 / sqrt(t)) * reg) END AS w3, CASE WHEN penalty = 'l2' THEN o4 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a4 ELSE sign((o4 - (1.0 / sqrt(t)) * a4)) * greatest(0.0, abs((o4 - (1.0 / sqrt(t)) * a4)) - (1.0 / sqrt(t)) * reg) END AS w4, CASE WHEN penalty = 'l2' THEN o5 * (1 - (1.0 / sqrt(t)) * reg) - (1.0 / sqrt(t)) * a5 ELSE sign((o5 - (1.0 / sqrt(t)) * a5)) * greatest(0.0, abs((o5 - (1.0 / sqrt(t)) * a5)) - (1.0 / sqrt(t)) * reg) END AS w5
    FROM (
      SELECT g.run, any_value(g.loss) AS loss, any_value(g.penalty) AS penalty, any_value(g.reg) AS reg,
        any_value(g.horizon) AS horizon, any_value(g.t) + 1 AS t,
        any_value(g.w0) AS o0, any_value(g.w1) AS o1, any_value(g.w2) AS o2, any_value(g.w3) AS o3, any_value(g.w4) AS o4, any_value(g.w5) AS o5,
        avg(res * x0) AS a0, avg(res * x1) AS a1, avg(res * x2) AS a2, avg(res * x3) AS a3, avg(res * x4) AS a4, avg(res * x5) AS a5
      FROM (
        SELECT g.*, r.temperature AS x0, r.nausea AS x1, r.lumbar_pain AS x2, r.urine_pushing AS x3, r.micturition_pain AS x4, r.burning AS x5, CASE WHEN g.loss = 'logistic' THEN 1.0 / (1.0 + exp(-(g.w0 * r.temperature + g.w1 * r.nausea + g.w2 * r.lumbar_pain + g.w3 * r.urine_pushing + g.w4 * r.micturition_pain + g.w5 * r.burning))) - r.label WHEN (2 * r.label - 1) * (g.w0 * r.temperature + g.w1 * r.nausea + g.w2 * r.lumbar_pain + g.w3 * r.urine_pushing + g.w4 * r.micturition_pain + g.w5 * r.burning) < 1 THEN -(2 * r.label - 1) ELSE 0.0 END AS res
        FROM dg_gd g, dg_rows r
        WHERE NOT g.stopped AND g.t < g.horizon
      ) g
      GROUP BY g.run
    )
  )
),
dg_final AS (SELECT * FROM dg_gd ORDER BY t DESC LIMIT 1)
SELECT t.label, CASE WHEN w.w0 * t.temperature + w.w1 * t.nausea + w.w2 * t.lumbar_pain + w.w3 * t.urine_pushing + w.w4 * t.micturition_pain + w.w5 * t.burning > 0 THEN 1.0 ELSE 0.0 END::DOUBLE AS prediction, count(*) AS n
FROM valid t, dg_final w WHERE ('0x' || substr(md5('11:' || line_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 >= 0.8 GROUP BY ALL
