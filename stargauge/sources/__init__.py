"""Readers for input tables and raw archives, and storage for results."""
