"""Market capitalisation: totals, market shares, a cap-weighted index and supply changes."""
