"""Model training and inference with Spark."""
