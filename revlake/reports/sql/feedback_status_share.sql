SELECT type, active / total * 100 AS active, churned / total * 100 AS churned, trial / total * 100 AS trial,
    other_status / total * 100 AS other_status
FROM (SELECT *, active + churned + trial + other_status AS total FROM feedback_status_pivot)
