"""Readers for the raw feeds and their declared schemas."""
