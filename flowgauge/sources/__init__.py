"""Readers for input tables and files, and writers for output tables and reports."""
