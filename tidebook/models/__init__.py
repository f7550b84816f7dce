"""Statistical models: redemption risk, flow forecasts, alerts and scorecard anomaly detection."""
