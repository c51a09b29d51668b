"""Stateless DataFrame transformations that do not persist any tables."""
