WITH lines AS (
  SELECT drop_file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM conn_lines
),
fields AS (
  SELECT *, list_transform(string_split(text, ','),
    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN x[2:length(x) - 1] ELSE x END) AS f
  FROM lines
),
checked AS (
  SELECT *, CASE
    WHEN trim(text) = '' THEN 'blank'
    WHEN f[1] = 'c0' THEN 'header'
    WHEN len(f) < 42 THEN 'short'
    WHEN len(f) > 42 THEN 'long'
    WHEN list_bool_or(list_transform([f[1], f[5], f[6], f[7], f[8], f[9], f[10], f[11], f[12], f[13], f[14], f[15], f[16], f[17], f[18], f[19], f[20], f[21], f[22], f[23], f[24], f[25], f[26], f[27], f[28], f[29], f[30], f[31], f[32], f[33], f[34], f[35], f[36], f[37], f[38], f[39], f[40], f[41]],
      lambda x: NOT coalesce(regexp_full_match(x, '[+-]?[0-9]+(\.[0-9]+)?'), false) OR coalesce(isinf(TRY_CAST(x AS DOUBLE)), false))) THEN 'bad_number'
  END AS reason
  FROM fields
)
SELECT drop_file, line_no, reason, line FROM checked WHERE reason IS NOT NULL
