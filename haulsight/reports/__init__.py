"""Delivery and cost reports. Unless documented otherwise, functions expect cleaned orders and do not deduplicate."""
