SELECT *, round_even(churned / customers * 100 * 100, 0) / 100 AS churned_pct FROM metrics_by_dimension
