-- runtime_warmup_trend: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT r.experiment_id, e.suite, e.name, count(*)::BIGINT AS runs,
       regr_intercept(r.time, r.run) AS intercept_ms, regr_slope(r.time, r.run) AS slope_ms
FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id WHERE r.time IS NOT NULL
GROUP BY r.experiment_id, e.suite, e.name HAVING count(DISTINCT r.run) >= 2
