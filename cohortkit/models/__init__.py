"""Statistical models. All passes over patient data run in Spark; only coefficients leave it."""
