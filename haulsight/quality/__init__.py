"""Validation, cleaning and data quality audits for orders."""
