"""Models trained on silver data for catalogue imputation, user profiling and anomaly detection."""
