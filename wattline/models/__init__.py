"""Statistical models of meter behaviour: baselines, segments, forecasts and fault scores."""
