"""Readers for the input tables, delivered files and the raw CSV directory."""
