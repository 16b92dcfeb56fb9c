"""Machine learning models trained on the refined events."""
