SELECT outcome, count(*) AS lines FROM classified GROUP BY outcome
