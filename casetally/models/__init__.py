"""Estimation and prediction models trained on the export archive."""
