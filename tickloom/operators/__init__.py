"""Reusable DataFrame transformations designed to avoid skew from hot keys."""
