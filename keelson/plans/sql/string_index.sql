WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
)
SELECT c2 AS value, count(*) AS n, (row_number() OVER (ORDER BY count(*) DESC, c2) - 1)::DOUBLE AS index
FROM distinct_records WHERE c2 IS NOT NULL GROUP BY c2
