"""Reusable DataFrame transformations and model-fitting steps."""
