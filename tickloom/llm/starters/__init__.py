"""Starter training data for the three models whose labels are not supplied with a corpus.

All rows are synthetic, generated from rules with a fixed seed, and are enough to bootstrap usable models.
Each training function accepts any table with the same schema, so add reviewed rows as they become available.
"""
