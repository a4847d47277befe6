"""Carrier performance management: contract scorecards, lane-adjusted comparisons and volume allocation."""
