"""Machine learning models: patient clustering and similarity search, lipid models and forecasts."""
