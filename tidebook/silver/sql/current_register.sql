-- Each client's latest register record.
SELECT * FROM client_register
WHERE client_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY client_id
    ORDER BY loaded_at DESC, client_name DESC, phone DESC, email DESC, tax_id DESC, declared_total DESC,
             suitability DESC, fee_based DESC, segment DESC, investor_type DESC, adviser_code DESC) = 1
