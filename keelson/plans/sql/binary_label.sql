WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
)
SELECT conn_id, c41, CASE WHEN c41 = 'normal.' THEN 0.0 ELSE 1.0 END::DOUBLE AS label
FROM distinct_records
