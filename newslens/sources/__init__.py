"""Readers of the input tables and raw files, always with explicit schemas."""
