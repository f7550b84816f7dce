-- Every row of the adviser reporting tables, and whether it lies outside any unit.
SELECT 'net_flow_by_adviser' AS table_name, strftime(as_of, '%Y%m')::INT AS yyyymm, adviser_code,
       unit_name = 'Sem estrutura' AS lacks_unit
FROM net_flow_by_adviser
UNION ALL SELECT 'activations_by_adviser', yyyymm, adviser_code, unit_id IS NULL FROM activations_by_adviser
UNION ALL SELECT 'effort_by_adviser', yyyymm, adviser_code, unit_id IS NULL FROM effort_by_adviser
UNION ALL SELECT 'nps_by_adviser', yyyymm, adviser_code, unit_id IS NULL FROM nps_by_adviser
UNION ALL SELECT 'return_vs_benchmark', yyyymm, adviser_code, unit_id IS NULL FROM return_vs_benchmark
