-- Fresh months, plus the stored months that no fresh row covers.
SELECT * EXCLUDE (scope), scope = 'fresh' AS is_fresh
FROM returns_by_scope
WHERE scope = 'fresh'
   OR scope = 'stored' AND yyyymm NOT IN (SELECT yyyymm FROM returns_by_scope WHERE scope = 'fresh')
