-- Buckets change where the rows lie, and none of their values.
SELECT * FROM client_360
