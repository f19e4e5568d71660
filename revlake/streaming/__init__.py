"""Structured Streaming jobs that keep warehouse tables up to date.

The jobs accept arbitrarily late data, so they use no watermarks, and they store their state in queryable warehouse
tables. Results do not depend on arrival order, micro-batch boundaries or restarts.
"""
