"""Incremental table maintenance for order inserts, corrections and cancellations."""
