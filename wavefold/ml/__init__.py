"""Features, models and metrics. Models are trained on responses aggregated into weighted rows (cells)."""
