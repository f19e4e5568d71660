"""Landing zone for many small CSV deliveries, stored as one row per file, each with its own header."""
