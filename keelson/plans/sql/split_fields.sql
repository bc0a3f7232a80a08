WITH parts AS (
  SELECT line_id, line, string_split(line, chr(9)) AS p FROM diagnosis_lines
)
SELECT line_id, (CASE WHEN line = '' THEN 1 ELSE len(p) END)::INTEGER AS n_fields, p[1] AS f0, p[2] AS f1, p[3] AS f2, p[4] AS f3, p[5] AS f4, p[6] AS f5, p[7] AS f6, p[8] AS f7 FROM parts
