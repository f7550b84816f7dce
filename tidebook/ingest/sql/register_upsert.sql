-- The current register after the files are merged into it.
WITH incoming AS (
    SELECT * EXCLUDE (file_path, line_no) FROM register_lines
    QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY loaded_at DESC, file_path DESC, line_no DESC) = 1
),
changed AS (
    SELECT * EXCLUDE (loaded_at) FROM incoming EXCEPT SELECT * EXCLUDE (loaded_at) FROM current_register
)
SELECT *, if(client_id IN (SELECT client_id FROM current_register), 'update', 'insert') AS action
FROM incoming SEMI JOIN changed USING (client_id)
UNION ALL
SELECT *, 'keep' FROM current_register ANTI JOIN changed USING (client_id)
