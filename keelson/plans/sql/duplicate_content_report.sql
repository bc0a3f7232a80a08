WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
),
copies AS (SELECT c41, count(*) AS copies FROM distinct_records GROUP BY c0, c1, c2, c3, c4, c5, c6, c7, c8, c9, c10, c11, c12, c13, c14, c15, c16, c17, c18, c19, c20, c21, c22, c23, c24, c25, c26, c27, c28, c29, c30, c31, c32, c33, c34, c35, c36, c37, c38, c39, c40, c41)
SELECT c41, sum(copies)::BIGINT AS records, count(*) AS distinct_contents, max(copies) AS largest
FROM copies GROUP BY c41
