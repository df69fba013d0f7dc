"""Readers for input tables and files, and storage for tables, models and exports."""
