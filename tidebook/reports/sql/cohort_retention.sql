-- Each cohort on the last extract day of every month.
SELECT strftime(snap_date, '%Y%m')::INT AS yyyymm, p.cohort, cohort_size, count(*) AS clients,
       count(*) FILTER (status = 'ATIVO') AS active, 100 * active / clients AS retention_pct,
       avg(months_as_client) AS mean_months, avg(sow_fraction) AS mean_sow
FROM client_profile_history p
JOIN (SELECT cohort, count(DISTINCT client_id) AS cohort_size FROM client_profile_history GROUP BY cohort) s
  ON s.cohort IS NOT DISTINCT FROM p.cohort
WHERE snap_date IN (SELECT max(snap_date) FROM client_snapshots GROUP BY last_day(snap_date))
GROUP BY 1, 2, 3
