-- The error-free assignments without their person.
SELECT row_id, 'AAI' || lpad(((row_id % 999 + 999) % 999)::VARCHAR, 3, '0') AS masked_code,
       indicator_code, weight, valid_from, valid_to
FROM assignment_sheet_load WHERE len(errors) = 0
