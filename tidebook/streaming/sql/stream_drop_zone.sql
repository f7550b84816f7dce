-- The rows of every ingest job by load time.
WITH loaded(job_name, loaded_at) AS (
    SELECT 'ingest_snapshots', loaded_at FROM ingest_snapshots
    UNION ALL SELECT 'ingest_flows', loaded_at FROM ingest_flows
    UNION ALL SELECT 'ingest_account_events', loaded_at FROM ingest_account_events
    UNION ALL SELECT 'ingest_transfers', loaded_at FROM ingest_transfers
    UNION ALL SELECT 'ingest_register', loaded_at FROM ingest_register
    UNION ALL SELECT 'ingest_rate_feed', loaded_at FROM ingest_rate_feed
    UNION ALL SELECT 'ingest_positions', loaded_at FROM ingest_positions
    UNION ALL SELECT 'ingest_external_positions', loaded_at FROM ingest_external_positions
    UNION ALL SELECT 'ingest_consents', loaded_at FROM ingest_consents
    UNION ALL SELECT 'ingest_effort', loaded_at FROM ingest_effort
    UNION ALL SELECT 'ingest_survey_sends', loaded_at FROM ingest_survey_sends
    UNION ALL SELECT 'ingest_survey_answers', loaded_at FROM ingest_survey_answers
    UNION ALL SELECT 'ingest_returns', loaded_at FROM ingest_returns
)
SELECT job_name, loaded_at, count(*) AS row_count FROM loaded GROUP BY ALL
