"""Metrics, quality gates and audits over logged predictions and hyperparameter search scores."""
