"""Statistical models, trained on pre-aggregated weighted rows to avoid rescanning the raw data."""
