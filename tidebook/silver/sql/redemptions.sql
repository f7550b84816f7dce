-- Cash debits and valued transfers out.
SELECT * EXCLUDE (loaded_at) FROM redemption_arrivals
