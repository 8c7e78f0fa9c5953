"""Distributed classifiers, feature encoding and model storage."""
