"""Models trained with Spark MLlib, saved, and evaluated on held-out data."""
