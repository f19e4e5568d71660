"""Individual steps of the daily pipeline, each run in isolation on a full table to trace a metric to its source."""
