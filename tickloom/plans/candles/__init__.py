"""Candles and technical indicators for charts."""
