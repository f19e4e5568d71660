SELECT customer_id, name, email, plan, count(*) AS problems, count(*) FILTER (NOT resolved) AS open_problems,
    max(f.created_at) AS last_problem_date,
    first(message ORDER BY f.created_at DESC NULLS LAST, feedback_id DESC) AS last_message
FROM silver_customers JOIN silver_feedbacks f USING (customer_id)
WHERE status = 'trial' AND type IN ('bug', 'complaint')
GROUP BY ALL
