"""Analytics beyond the standard reports: progress, course difficulty and forecasts."""
