"""Pipelines that orchestrate the other packages: the full refresh and its individual stages."""
