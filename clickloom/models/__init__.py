"""Models trained on event data: propensities, segments, recommendations, forecasts, attribution and outliers."""
