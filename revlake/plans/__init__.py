"""Resumable pipelines that write tables in dependency order."""
