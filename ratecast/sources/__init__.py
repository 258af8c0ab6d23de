"""Readers and writers for input tables, text exports, zip archives, job outputs and saved models."""
