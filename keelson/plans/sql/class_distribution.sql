WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
)
SELECT c41, CASE WHEN ('0x' || substr(md5('11:' || conn_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8 THEN 'train' ELSE 'test' END AS side,
  CASE WHEN c41 = 'normal.' THEN 0.0 ELSE 1.0 END::DOUBLE AS label, count(*) AS n
FROM distinct_records GROUP BY ALL
