"""Routing across the network of regions."""
