SELECT row_order, r.resolved, v.resolved AS clean_resolved
FROM raw_feedbacks r JOIN feedback_versions v USING (row_order)
