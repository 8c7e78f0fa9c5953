"""Prediction request validation, model serving and batch scoring."""
