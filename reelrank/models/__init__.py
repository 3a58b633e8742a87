"""Model training, incremental updates and evaluation."""
