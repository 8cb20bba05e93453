-- Report rows stamped with the run day and the day before.
SELECT *, DATE '2018-12-10' AS run_dt, DATE '2018-12-09' AS prior_dt FROM ({{recommendation_report}}) r
