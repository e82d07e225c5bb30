"""Statistical models: priors, curve fitting, forecasting, clustering, classification and topics."""
