"""Conversion of asset prices to local currency, and related reports."""
