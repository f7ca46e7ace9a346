-- run_listing: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT e.name, e.suite, r.time AS runtime, r.run FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id
