WITH distinct_new AS (
  SELECT * FROM conn_unlabeled
  QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY arrived_at) = 1
),
distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
),
accepted AS (
  SELECT * FROM distinct_records
  WHERE c1 IS NOT NULL AND c2 IS NOT NULL AND c3 IS NOT NULL AND c4 IS NOT NULL AND c5 IS NOT NULL AND c6 IS NOT NULL AND c7 IS NOT NULL AND c8 IS NOT NULL AND c9 IS NOT NULL AND c10 IS NOT NULL AND c11 IS NOT NULL AND c12 IS NOT NULL AND c13 IS NOT NULL AND c14 IS NOT NULL AND c15 IS NOT NULL AND c16 IS NOT NULL AND c17 IS NOT NULL AND c18 IS NOT NULL AND c19 IS NOT NULL AND c20 IS NOT NULL AND c21 IS NOT NULL AND c22 IS NOT NULL AND c23 IS NOT NULL AND c24 IS NOT NULL AND c25 IS NOT NULL AND c26 IS NOT NULL AND c27 IS NOT NULL AND c28 IS NOT NULL AND c29 IS NOT NULL AND c30 IS NOT NULL AND c31 IS NOT NULL AND c32 IS NOT NULL AND c33 IS NOT NULL AND c34 IS NOT NULL AND c35 IS NOT NULL AND c36 IS NOT NULL AND c37 IS NOT NULL AND c38 IS NOT NULL AND c39 IS NOT NULL AND c40 IS NOT NULL
    AND NOT (lower(c24::VARCHAR) LIKE '%nan') AND NOT (lower(c25::VARCHAR) LIKE '%nan') AND NOT (lower(c26::VARCHAR) LIKE '%nan') AND NOT (lower(c27::VARCHAR) LIKE '%nan') AND NOT (lower(c28::VARCHAR) LIKE '%nan') AND NOT (lower(c29::VARCHAR) LIKE '%nan') AND NOT (lower(c30::VARCHAR) LIKE '%nan') AND NOT (lower(c33::VARCHAR) LIKE '%nan') AND NOT (lower(c34::VARCHAR) LIKE '%nan') AND NOT (lower(c35::VARCHAR) LIKE '%nan') AND NOT (lower(c36::VARCHAR) LIKE '%nan') AND NOT (lower(c37::VARCHAR) LIKE '%nan') AND NOT (lower(c38::VARCHAR) LIKE '%nan') AND NOT (lower(c39::VARCHAR) LIKE '%nan') AND NOT (lower(c40::VARCHAR) LIKE '%nan')
),
indexes AS (
  SELECT col, val, n, (row_number() OVER (PARTITION BY col ORDER BY n DESC, val) - 1)::DOUBLE AS idx
  FROM (
    SELECT 'c1' AS col, c1 AS val, count(*) AS n FROM accepted GROUP BY c1
    UNION ALL SELECT 'c2', c2, count(*) FROM accepted GROUP BY c2
    UNION ALL SELECT 'c3', c3, count(*) FROM accepted GROUP BY c3
    UNION ALL SELECT 'c41', c41, count(*) FROM accepted WHERE c41 IS NOT NULL GROUP BY c41
  )
),
new_values AS (
  SELECT 'c1' AS "column", c1 AS value FROM distinct_new WHERE c1 IS NOT NULL
  UNION ALL SELECT 'c2', c2 FROM distinct_new WHERE c2 IS NOT NULL
  UNION ALL SELECT 'c3', c3 FROM distinct_new WHERE c3 IS NOT NULL
)
SELECT "column", value, count(*) AS n FROM new_values
WHERE NOT EXISTS (SELECT 1 FROM indexes i WHERE i.col = new_values."column" AND i.val = new_values.value)
GROUP BY ALL
