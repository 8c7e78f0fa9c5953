"""Scan source files for credentials, banned file names and banned phrases."""
