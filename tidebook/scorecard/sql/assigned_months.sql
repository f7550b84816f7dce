-- Each standing assignment once per closed month of its quarter.
SELECT * FROM (SELECT *, strftime(valid_from, '%Y%m')::INT + unnest([0, 1, 2]) AS yyyymm FROM standing_assignments)
WHERE yyyymm <= 202506
