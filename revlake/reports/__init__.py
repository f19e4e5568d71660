"""Standard reports: fourteen small summary tables, one per chart."""
