"""Models trained on the daily table: clusters, lookalikes, churn, forecasts and offers."""
