"""Models trained on tick data: forecasts, volatility, sectors, factors, regimes and anomalies."""
