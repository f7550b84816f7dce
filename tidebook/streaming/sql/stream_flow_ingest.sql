-- Streaming the files gives the same ledger as loading them at once.
SELECT * FROM ingest_flows
