"""Models trained on the radar tables. Each can be saved and applied without retraining."""
