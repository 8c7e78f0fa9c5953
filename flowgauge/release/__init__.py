"""The model registry and release readiness checks for a run."""
