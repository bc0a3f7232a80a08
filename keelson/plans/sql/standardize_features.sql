WITH distinct_records AS (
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
model_table AS (
  SELECT a.conn_id, CASE WHEN a.c41 = 'normal.' THEN 0.0 ELSE 1.0 END::DOUBLE AS label,
    a.c4::DOUBLE AS c4, a.c5::DOUBLE AS c5, a.c6::DOUBLE AS c6, a.c7::DOUBLE AS c7, a.c8::DOUBLE AS c8, a.c9::DOUBLE AS c9, a.c10::DOUBLE AS c10, a.c11::DOUBLE AS c11, a.c12::DOUBLE AS c12, a.c13::DOUBLE AS c13, a.c14::DOUBLE AS c14, a.c15::DOUBLE AS c15, a.c16::DOUBLE AS c16, a.c17::DOUBLE AS c17, a.c18::DOUBLE AS c18, a.c19::DOUBLE AS c19, a.c20::DOUBLE AS c20, a.c21::DOUBLE AS c21, a.c22::DOUBLE AS c22, a.c23::DOUBLE AS c23, a.c24::DOUBLE AS c24, a.c25::DOUBLE AS c25, a.c26::DOUBLE AS c26, a.c27::DOUBLE AS c27, a.c28::DOUBLE AS c28, a.c29::DOUBLE AS c29, a.c30::DOUBLE AS c30, a.c31::DOUBLE AS c31, a.c32::DOUBLE AS c32, a.c33::DOUBLE AS c33, a.c34::DOUBLE AS c34, a.c35::DOUBLE AS c35, a.c36::DOUBLE AS c36, a.c37::DOUBLE AS c37, a.c38::DOUBLE AS c38, a.c39::DOUBLE AS c39, a.c40::DOUBLE AS c40,
    i1.idx AS c1_index, i2.idx AS c2_index, i3.idx AS c3_index
  FROM accepted a
  JOIN indexes i1 ON i1.col = 'c1' AND i1.val = a.c1
  JOIN indexes i2 ON i2.col = 'c2' AND i2.val = a.c2
  JOIN indexes i3 ON i3.col = 'c3' AND i3.val = a.c3
),
stddevs AS (SELECT stddev_samp(c4) AS s_c4, stddev_samp(c5) AS s_c5, stddev_samp(c6) AS s_c6, stddev_samp(c7) AS s_c7, stddev_samp(c8) AS s_c8, stddev_samp(c9) AS s_c9, stddev_samp(c10) AS s_c10, stddev_samp(c11) AS s_c11, stddev_samp(c12) AS s_c12, stddev_samp(c13) AS s_c13, stddev_samp(c14) AS s_c14, stddev_samp(c15) AS s_c15, stddev_samp(c16) AS s_c16, stddev_samp(c17) AS s_c17, stddev_samp(c18) AS s_c18, stddev_samp(c19) AS s_c19, stddev_samp(c20) AS s_c20, stddev_samp(c21) AS s_c21, stddev_samp(c22) AS s_c22, stddev_samp(c23) AS s_c23, stddev_samp(c24) AS s_c24, stddev_samp(c25) AS s_c25, stddev_samp(c26) AS s_c26, stddev_samp(c27) AS s_c27, stddev_samp(c28) AS s_c28, stddev_samp(c29) AS s_c29, stddev_samp(c30) AS s_c30, stddev_samp(c31) AS s_c31, stddev_samp(c32) AS s_c32, stddev_samp(c33) AS s_c33, stddev_samp(c34) AS s_c34, stddev_samp(c35) AS s_c35, stddev_samp(c36) AS s_c36, stddev_samp(c37) AS s_c37, stddev_samp(c38) AS s_c38, stddev_samp(c39) AS s_c39, stddev_samp(c40) AS s_c40, stddev_samp(c1_index) AS s_c1_index, stddev_samp(c2_index) AS s_c2_index, stddev_samp(c3_index) AS s_c3_index FROM model_table WHERE ('0x' || substr(md5('11:' || conn_id::VARCHAR), 1, 8))::BIGINT / 4294967296.0 < 0.8)
SELECT conn_id, label, [CASE WHEN coalesce(s_c4, 0) = 0 THEN 0.0 ELSE c4 / s_c4 END, CASE WHEN coalesce(s_c5, 0) = 0 THEN 0.0 ELSE c5 / s_c5 END, CASE WHEN coalesce(s_c6, 0) = 0 THEN 0.0 ELSE c6 / s_c6 END, CASE WHEN coalesce(s_c7, 0) = 0 THEN 0.0 ELSE c7 / s_c7 END, CASE WHEN coalesce(s_c8, 0) = 0 THEN 0.0 ELSE c8 / s_c8 END, CASE WHEN coalesce(s_c9, 0) = 0 THEN 0.0 ELSE c9 / s_c9 END, CASE WHEN coalesce(s_c10, 0) = 0 THEN 0.0 ELSE c10 / s_c10 END, CASE WHEN coalesce(s_c11, 0) = 0 THEN 0.0 ELSE c11 / s_c11 END, CASE WHEN coalesce(s_c12, 0) = 0 THEN 0.0 ELSE c12 / s_c12 END, CASE WHEN coalesce(s_c13, 0) = 0 THEN 0.0 ELSE c13 / s_c13 END, CASE WHEN coalesce(s_c14, 0) = 0 THEN 0.0 ELSE c14 / s_c14 END, CASE WHEN coalesce(s_c15, 0) = 0 THEN 0.0 ELSE c15 / s_c15 END, CASE WHEN coalesce(s_c16, 0) = 0 THEN 0.0 ELSE c16 / s_c16 END, CASE WHEN coalesce(s_c17, 0) = 0 THEN 0.0 ELSE c17 / s_c17 END, CASE WHEN coalesce(s_c18, 0) = 0 THEN 0.0 ELSE c18 / s_c18 END, CASE WHEN coalesce(s_c19, 0) = 0 THEN 0.0 ELSE c19 / s_c19 END, CASE WHEN coalesce(s_c20, 0) = 0 THEN 0.0 ELSE c20 / s_c20 END, CASE WHEN coalesce(s_c21, 0) = 0 THEN 0.0 ELSE c21 / s_c21 END, CASE WHEN coalesce(s_c22, 0) = 0 THEN 0.0 ELSE c22 / s_c22 END, CASE WHEN coalesce(s_c23, 0) = 0 THEN 0.0 ELSE c23 / s_c23 END, CASE WHEN coalesce(s_c24, 0) = 0 THEN 0.0 ELSE c24 / s_c24 END, CASE WHEN coalesce(s_c25, 0) = 0 THEN 0.0 ELSE c25 / s_c25 END, CASE WHEN coalesce(s_c26, 0) = 0 THEN 0.0 ELSE c26 / s_c26 END, CASE WHEN coalesce(s_c27, 0) = 0 THEN 0.0 ELSE c27 / s_c27 END, CASE WHEN coalesce(s_c28, 0) = 0 THEN 0.0 ELSE c28 / s_c28 END, CASE WHEN coalesce(s_c29, 0) = 0 THEN 0.0 ELSE c29 / s_c29 END, CASE WHEN coalesce(s_c30, 0) = 0 THEN 0.0 ELSE c30 / s_c30 END, CASE WHEN coalesce(s_c31, 0) = 0 THEN 0.0 ELSE c31 / s_c31 END, CASE WHEN coalesce(s_c32, 0) = 0 THEN 0.0 ELSE c32 / s_c32 END, CASE WHEN coalesce(s_c33, 0) = 0 THEN 0.0 ELSE c33 / s_c33 END, CASE WHEN coalesce(s_c34, 0) = 0 THEN 0.0 ELSE c34 / s_c34 END, CASE WHEN coalesce(s_c35, 0) = 0 THEN 0.0 ELSE c35 / s_c35 END, CASE WHEN coalesce(s_c36, 0) = 0 THEN 0.0 ELSE c36 / s_c36 END, CASE WHEN coalesce(s_c37, 0) = 0 THEN 0.0 ELSE c37 / s_c37 END, CASE WHEN coalesce(s_c38, 0) = 0 THEN 0.0 ELSE c38 / s_c38 END, CASE WHEN coalesce(s_c39, 0) = 0 THEN 0.0 ELSE c39 / s_c39 END, CASE WHEN coalesce(s_c40, 0) = 0 THEN 0.0 ELSE c40 / s_c40 END, CASE WHEN coalesce(s_c1_index, 0) = 0 THEN 0.0 ELSE c1_index / s_c1_index END, CASE WHEN coalesce(s_c2_index, 0) = 0 THEN 0.0 ELSE c2_index / s_c2_index END, CASE WHEN coalesce(s_c3_index, 0) = 0 THEN 0.0 ELSE c3_index / s_c3_index END] AS features FROM model_table, stddevs
