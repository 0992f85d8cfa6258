"""Models trained on the store: hardware tiers, prices, churn, forecasts and outliers."""
