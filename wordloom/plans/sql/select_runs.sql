-- select_runs: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT r.id AS run_id, r.experiment_id, e.suite, e.name, r.run, r.time FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id
WHERE e.suite = 'wordcount.scaleout.main' AND e.name = 'wc.flink.top160' AND r.run = 1
