"""Prediction, classification, clustering and route shape models trained on position history."""
