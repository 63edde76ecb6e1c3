"""Rating, network and machine learning models."""
