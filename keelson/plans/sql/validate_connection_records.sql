WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
),
checked AS (
  SELECT conn_id,
    CASE
      WHEN c1 IS NULL OR c2 IS NULL OR c3 IS NULL THEN 'null_category'
      WHEN c4 IS NULL OR c5 IS NULL OR c6 IS NULL OR c7 IS NULL OR c8 IS NULL OR c9 IS NULL OR c10 IS NULL OR c11 IS NULL OR c12 IS NULL OR c13 IS NULL OR c14 IS NULL OR c15 IS NULL OR c16 IS NULL OR c17 IS NULL OR c18 IS NULL OR c19 IS NULL OR c20 IS NULL OR c21 IS NULL OR c22 IS NULL OR c23 IS NULL OR c24 IS NULL OR c25 IS NULL OR c26 IS NULL OR c27 IS NULL OR c28 IS NULL OR c29 IS NULL OR c30 IS NULL OR c31 IS NULL OR c32 IS NULL OR c33 IS NULL OR c34 IS NULL OR c35 IS NULL OR c36 IS NULL OR c37 IS NULL OR c38 IS NULL OR c39 IS NULL OR c40 IS NULL THEN 'null_feature'
      WHEN (lower(c24::VARCHAR) LIKE '%nan') OR (lower(c25::VARCHAR) LIKE '%nan') OR (lower(c26::VARCHAR) LIKE '%nan') OR (lower(c27::VARCHAR) LIKE '%nan') OR (lower(c28::VARCHAR) LIKE '%nan') OR (lower(c29::VARCHAR) LIKE '%nan') OR (lower(c30::VARCHAR) LIKE '%nan') OR (lower(c33::VARCHAR) LIKE '%nan') OR (lower(c34::VARCHAR) LIKE '%nan') OR (lower(c35::VARCHAR) LIKE '%nan') OR (lower(c36::VARCHAR) LIKE '%nan') OR (lower(c37::VARCHAR) LIKE '%nan') OR (lower(c38::VARCHAR) LIKE '%nan') OR (lower(c39::VARCHAR) LIKE '%nan') OR (lower(c40::VARCHAR) LIKE '%nan') THEN 'nan_feature'
      WHEN c24 < 0 OR c24 > 1 OR c25 < 0 OR c25 > 1 OR c26 < 0 OR c26 > 1 OR c27 < 0 OR c27 > 1 OR c28 < 0 OR c28 > 1 OR c29 < 0 OR c29 > 1 OR c30 < 0 OR c30 > 1 OR c33 < 0 OR c33 > 1 OR c34 < 0 OR c34 > 1 OR c35 < 0 OR c35 > 1 OR c36 < 0 OR c36 > 1 OR c37 < 0 OR c37 > 1 OR c38 < 0 OR c38 > 1 OR c39 < 0 OR c39 > 1 OR c40 < 0 OR c40 > 1 THEN 'bad_rate'
      WHEN c41 IS NULL OR NOT ends_with(c41, '.') THEN 'bad_label'
    END AS reason
  FROM distinct_records
)
SELECT conn_id, reason FROM checked WHERE reason IS NOT NULL
