-- Transfer requests with their month and standardised outcome.
SELECT *, strftime(requested_on, '%Y%m')::INT AS yyyymm, lower(trim(status, ' ')) AS outcome
FROM account_moves WHERE kind = 'transferencia'
