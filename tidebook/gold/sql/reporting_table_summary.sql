-- Rows and advisers per month in the adviser reporting tables.
SELECT table_name, yyyymm, count(*) AS row_count, count(DISTINCT adviser_code) AS advisers,
       count(DISTINCT adviser_code) FILTER (lacks_unit) AS advisers_without_unit
FROM adviser_placements GROUP BY ALL
