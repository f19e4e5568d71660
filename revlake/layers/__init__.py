"""Medallion layers: bronze stores the raw exports, silver cleans them, and gold joins and aggregates them."""
