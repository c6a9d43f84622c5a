"""Machine learning models: forecasting, clustering, and layout inference for unconfigured sites."""
