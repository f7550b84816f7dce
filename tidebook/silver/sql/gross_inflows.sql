-- Cash credits and valued transfers in.
SELECT * EXCLUDE (loaded_at) FROM inflow_arrivals
