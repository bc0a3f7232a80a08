WITH parts AS (
  SELECT line_id, line, string_split(line, chr(9)) AS p FROM diagnosis_lines
)
SELECT line_id, CASE WHEN regexp_full_match(replace(p[1], ',', '.'), '[+-]?[0-9]+(\.[0-9]+)?') THEN CAST(replace(p[1], ',', '.') AS DOUBLE) END AS temperature FROM parts
