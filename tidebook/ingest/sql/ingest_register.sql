-- The clients that the register does not hold yet.
SELECT * EXCLUDE (file_path, line_no)
FROM register_lines ANTI JOIN client_register USING (client_id)
QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY loaded_at, file_path, line_no DESC) = 1
