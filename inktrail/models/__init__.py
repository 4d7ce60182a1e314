"""Prediction and clustering models trained on the stored tables."""
