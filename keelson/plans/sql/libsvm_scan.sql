WITH kept AS (
  SELECT line_id, string_split(rtrim(line), ' ') AS tok FROM sparse_lines
  WHERE trim(line) <> '' AND NOT starts_with(line, '#')
),
entries AS (
  SELECT line_id, TRY_CAST(tok[1] AS DOUBLE) AS label,
    list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 1) AS INTEGER)) AS idx,
    list_transform(tok[2:], lambda x: TRY_CAST(split_part(x, ':', 2) AS DOUBLE)) AS val
  FROM kept
),
checked AS (
  SELECT *, CASE
    WHEN coalesce(list_bool_or(list_transform(idx, lambda i: i IS NULL OR i < 1 OR i > 3200)), false) THEN 'bad_index'
    WHEN len(idx) > 1 AND list_bool_or(list_transform(range(1, len(idx)), lambda k: idx[k + 1] <= idx[k])) THEN 'bad_order'
    ELSE 'ok' END AS status
  FROM entries
)
SELECT line_id, status, CASE WHEN status = 'ok' THEN label END AS label,
  CASE WHEN status = 'ok' THEN list_transform(idx, lambda i: i - 1) END AS indices,
  CASE WHEN status = 'ok' THEN val END AS "values"
FROM checked
