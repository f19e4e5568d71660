"""Analytics on the silver and gold layers: revenue over time, subscription lifecycles, accounts and feedback."""
