"""Pipelines that chain multiple jobs and can resume after an interruption."""
