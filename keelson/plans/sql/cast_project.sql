WITH distinct_records AS (
  SELECT * FROM conn_records
  QUALIFY row_number() OVER (PARTITION BY conn_id ORDER BY loaded_at) = 1
)
SELECT conn_id, c4::DOUBLE AS c4, c5::DOUBLE AS c5, c6::DOUBLE AS c6, c7::DOUBLE AS c7, c8::DOUBLE AS c8, c9::DOUBLE AS c9, c10::DOUBLE AS c10, c11::DOUBLE AS c11, c12::DOUBLE AS c12, c13::DOUBLE AS c13, c14::DOUBLE AS c14, c15::DOUBLE AS c15, c16::DOUBLE AS c16, c17::DOUBLE AS c17, c18::DOUBLE AS c18, c19::DOUBLE AS c19, c20::DOUBLE AS c20, c21::DOUBLE AS c21, c22::DOUBLE AS c22, c23::DOUBLE AS c23, c24::DOUBLE AS c24, c25::DOUBLE AS c25, c26::DOUBLE AS c26, c27::DOUBLE AS c27, c28::DOUBLE AS c28, c29::DOUBLE AS c29, c30::DOUBLE AS c30, c31::DOUBLE AS c31, c32::DOUBLE AS c32, c33::DOUBLE AS c33, c34::DOUBLE AS c34, c35::DOUBLE AS c35, c36::DOUBLE AS c36, c37::DOUBLE AS c37, c38::DOUBLE AS c38, c39::DOUBLE AS c39, c40::DOUBLE AS c40
FROM distinct_records
