"""Synthetic elections, pure Python reference tallies and comparison helpers. All names are fake."""
