"""The exchange's rates as a graph of currencies."""
