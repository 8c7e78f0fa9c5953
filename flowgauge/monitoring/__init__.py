"""Data quality and drift monitoring for feature batches, and health monitoring for the scoring service."""
