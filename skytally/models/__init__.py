"""Statistical and machine learning models. Readings are always aggregated before fitting."""
