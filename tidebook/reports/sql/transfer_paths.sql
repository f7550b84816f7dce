-- The paths of clients with several completed transfers.
SELECT client_id, count(*) AS transfers, min(requested_on) AS first_request, max(requested_on) AS last_request,
       string_agg(concat(origin_code, '->', adviser_code), ', '
                  ORDER BY requested_on NULLS FIRST, concat(origin_code, '->', adviser_code)) AS path
FROM transfer_requests WHERE outcome = 'concluido' AND client_id IS NOT NULL
GROUP BY client_id HAVING transfers >= 2
