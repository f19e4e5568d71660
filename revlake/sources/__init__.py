"""Readers and writers for raw extracts, CSV exports and warehouse tables."""
