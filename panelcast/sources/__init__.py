"""Readers for the order tables, CSV sales files and raw CSV export lines."""
