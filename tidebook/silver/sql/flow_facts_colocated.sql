-- Both flow facts. Buckets change where the snapshots lie, and no value.
SELECT 'gross_inflows' AS fact, * FROM gross_inflows
UNION ALL
SELECT 'redemptions', * FROM redemptions
