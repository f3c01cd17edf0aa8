"""Readers for the raw feeds and side tables."""
