-- The person behind each adviser code.
SELECT * FROM people
WHERE adviser_code IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY adviser_code ORDER BY crm_id) = 1
