WITH parts AS (
  SELECT line_id, line, string_split(line, chr(9)) AS p FROM diagnosis_lines
),
tokens AS (SELECT line_id, unnest(range(len(p))) AS position, unnest(p) AS token FROM parts WHERE line <> '')
SELECT line_id, position::INTEGER AS position, token, CASE token WHEN 'yes' THEN 1 WHEN 'no' THEN 0 END AS value
FROM tokens WHERE position BETWEEN 1 AND 7
