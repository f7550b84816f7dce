-- Advisers per level.
SELECT adviser_level, count(*) AS advisers, count(*) - count(ended_on) AS active, count(ended_on) AS inactive
FROM people WHERE adviser_code IS NOT NULL GROUP BY adviser_level
