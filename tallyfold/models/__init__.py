"""The five classifier families, hyperparameter tuning, and model persistence."""
