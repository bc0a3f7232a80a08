WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
),
counts AS (
  SELECT 'c1' AS "column", c1 AS value, count(*) AS n FROM distinct_records WHERE c1 IS NOT NULL GROUP BY c1
  UNION ALL SELECT 'c2', c2, count(*) FROM distinct_records WHERE c2 IS NOT NULL GROUP BY c2
  UNION ALL SELECT 'c3', c3, count(*) FROM distinct_records WHERE c3 IS NOT NULL GROUP BY c3
  UNION ALL SELECT 'c41', c41, count(*) FROM distinct_records WHERE c41 IS NOT NULL GROUP BY c41
)
SELECT "column", value, n, (row_number() OVER (PARTITION BY "column" ORDER BY n DESC, value) - 1)::DOUBLE AS index
FROM counts
