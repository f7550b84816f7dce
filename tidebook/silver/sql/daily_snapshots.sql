-- One snapshot per client and day.
SELECT * FROM client_snapshots
QUALIFY row_number() OVER (PARTITION BY client_id, snap_date ORDER BY adviser_code) = 1
