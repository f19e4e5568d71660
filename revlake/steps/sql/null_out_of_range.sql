SELECT row_order, r.channel, r.nps_score,
    if(v.channel = 'nps' AND v.nps_score NOT BETWEEN 0 AND 10, NULL, v.nps_score) AS clean_nps_score
FROM raw_feedbacks r JOIN feedback_versions v USING (row_order)
