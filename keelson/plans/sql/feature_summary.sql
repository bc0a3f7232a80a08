WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
)
  SELECT 'c4' AS feature, count(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c4::VARCHAR) LIKE '%nan') THEN c4::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c5' AS feature, count(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c5::VARCHAR) LIKE '%nan') THEN c5::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c6' AS feature, count(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c6::VARCHAR) LIKE '%nan') THEN c6::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c7' AS feature, count(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c7::VARCHAR) LIKE '%nan') THEN c7::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c8' AS feature, count(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c8::VARCHAR) LIKE '%nan') THEN c8::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c9' AS feature, count(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c9::VARCHAR) LIKE '%nan') THEN c9::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c10' AS feature, count(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c10::VARCHAR) LIKE '%nan') THEN c10::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c11' AS feature, count(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c11::VARCHAR) LIKE '%nan') THEN c11::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c12' AS feature, count(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c12::VARCHAR) LIKE '%nan') THEN c12::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c13' AS feature, count(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c13::VARCHAR) LIKE '%nan') THEN c13::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c14' AS feature, count(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c14::VARCHAR) LIKE '%nan') THEN c14::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c15' AS feature, count(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c15::VARCHAR) LIKE '%nan') THEN c15::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c16' AS feature, count(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c16::VARCHAR) LIKE '%nan') THEN c16::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c17' AS feature, count(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c17::VARCHAR) LIKE '%nan') THEN c17::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c18' AS feature, count(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c18::VARCHAR) LIKE '%nan') THEN c18::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c19' AS feature, count(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c19::VARCHAR) LIKE '%nan') THEN c19::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c20' AS feature, count(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c20::VARCHAR) LIKE '%nan') THEN c20::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c21' AS feature, count(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c21::VARCHAR) LIKE '%nan') THEN c21::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c22' AS feature, count(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c22::VARCHAR) LIKE '%nan') THEN c22::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c23' AS feature, count(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c23::VARCHAR) LIKE '%nan') THEN c23::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c24' AS feature, count(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c24::VARCHAR) LIKE '%nan') THEN c24::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c25' AS feature, count(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c25::VARCHAR) LIKE '%nan') THEN c25::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c26' AS feature, count(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c26::VARCHAR) LIKE '%nan') THEN c26::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c27' AS feature, count(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c27::VARCHAR) LIKE '%nan') THEN c27::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c28' AS feature, count(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c28::VARCHAR) LIKE '%nan') THEN c28::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c29' AS feature, count(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c29::VARCHAR) LIKE '%nan') THEN c29::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c30' AS feature, count(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c30::VARCHAR) LIKE '%nan') THEN c30::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c31' AS feature, count(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c31::VARCHAR) LIKE '%nan') THEN c31::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c32' AS feature, count(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c32::VARCHAR) LIKE '%nan') THEN c32::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c33' AS feature, count(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c33::VARCHAR) LIKE '%nan') THEN c33::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c34' AS feature, count(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c34::VARCHAR) LIKE '%nan') THEN c34::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c35' AS feature, count(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c35::VARCHAR) LIKE '%nan') THEN c35::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c36' AS feature, count(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c36::VARCHAR) LIKE '%nan') THEN c36::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c37' AS feature, count(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c37::VARCHAR) LIKE '%nan') THEN c37::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c38' AS feature, count(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c38::VARCHAR) LIKE '%nan') THEN c38::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c39' AS feature, count(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c39::VARCHAR) LIKE '%nan') THEN c39::DOUBLE END) AS max FROM distinct_records
UNION ALL
  SELECT 'c40' AS feature, count(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS n, count(*) - count(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS nulls, avg(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS mean, stddev_samp(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS stddev, min(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS min, max(CASE WHEN NOT (lower(c40::VARCHAR) LIKE '%nan') THEN c40::DOUBLE END) AS max FROM distinct_records
