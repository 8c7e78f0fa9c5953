"""Ingestion and preprocessing of source files and raw readings into the model-ready feature table."""
