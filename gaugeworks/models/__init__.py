"""Model training and inference on distributed tables."""
