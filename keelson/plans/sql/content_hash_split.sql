WITH lines AS (
  SELECT drop_file, line_no, line, regexp_replace(line, '\r$', '') AS text FROM conn_lines
),
fields AS (
  SELECT *, list_transform(string_split(text, ','),
    lambda x: CASE WHEN length(x) >= 2 AND starts_with(x, '"') AND ends_with(x, '"') THEN x[2:length(x) - 1] ELSE x END) AS f
  FROM lines
),
scanned AS (
  SELECT drop_file, line_no, text, f FROM fields WHERE trim(text) <> '' AND coalesce(f[1] <> 'c0', true)
),
hashed AS (SELECT drop_file, line_no, ('0x' || substr(md5('11:' || text), 1, 8))::BIGINT / 4294967296.0 AS u FROM scanned)
SELECT drop_file, line_no, u, CASE WHEN u < 0.8 THEN 'train' ELSE 'test' END AS side FROM hashed
