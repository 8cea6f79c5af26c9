"""Reusable DataFrame transformations for cleaning, naming, key assignment and versioning."""
