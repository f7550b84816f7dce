-- The latest extract of each custody.
SELECT * FROM holdings QUALIFY as_of = max(as_of) OVER (PARTITION BY custody)
