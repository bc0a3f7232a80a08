WITH parts AS (
  SELECT line_id, line, string_split(line, chr(9)) AS p FROM diagnosis_lines
),
parsed AS (SELECT line_id, CASE WHEN (CASE WHEN line = '' THEN 1 ELSE len(p) END) < 8 THEN 'short' WHEN (CASE WHEN regexp_full_match(replace(p[1], ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(p[1], ',', '.') AS DOUBLE) END) IS NULL THEN 'field_0' WHEN (CASE p[2] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_1' WHEN (CASE p[3] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_2' WHEN (CASE p[4] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_3' WHEN (CASE p[5] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_4' WHEN (CASE p[6] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_5' WHEN (CASE p[7] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_6' WHEN (CASE p[8] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END) IS NULL THEN 'field_7' ELSE 'ok' END AS status, p, line FROM parts)
SELECT line_id, status, CASE WHEN status = 'ok' THEN (CASE p[8] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS label,
  CASE WHEN status = 'ok' THEN CASE WHEN regexp_full_match(replace(p[1], ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(p[1], ',', '.') AS DOUBLE) END END AS temperature,
  CASE WHEN status = 'ok' THEN (CASE p[2] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS nausea,
  CASE WHEN status = 'ok' THEN (CASE p[3] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS lumbar_pain,
  CASE WHEN status = 'ok' THEN (CASE p[4] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS urine_pushing,
  CASE WHEN status = 'ok' THEN (CASE p[5] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS micturition_pain,
  CASE WHEN status = 'ok' THEN (CASE p[6] WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END)::DOUBLE END AS burning
FROM parsed
