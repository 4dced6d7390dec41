"""Time series statistics over ticks and returns."""
