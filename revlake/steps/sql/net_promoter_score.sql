SELECT channel, type, count(nps_score) AS scores,
    round_even(avg(nps_score) * 100, 0) / 100 AS avg_nps_score,
    round_even(sum((nps_score >= 9)::INT) / scores * 100 * 100, 0) / 100 AS promoters_pct,
    round_even(sum((nps_score <= 6)::INT) / scores * 100 * 100, 0) / 100 AS detractors_pct,
    round_even(sum((nps_score >= 9)::INT - (nps_score <= 6)::INT) / scores * 100 * 100, 0) / 100 AS nps_calc
FROM silver_feedbacks
GROUP BY channel, type
