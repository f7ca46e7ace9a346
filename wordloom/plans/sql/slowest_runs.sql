-- slowest_runs: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH j AS (SELECT r.id AS run_id, e.suite, e.name, r.run, r.time FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id WHERE r.time IS NOT NULL),
k AS (SELECT *, (rank() OVER (ORDER BY time DESC))::INTEGER AS rank FROM j)
SELECT run_id, suite, name, run, time, rank FROM k WHERE rank <= 10
