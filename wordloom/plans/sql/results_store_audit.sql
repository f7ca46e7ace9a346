-- results_store_audit: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT 'experiment_repeated' AS finding, id FROM experiment e
WHERE EXISTS (SELECT 1 FROM experiment o WHERE o.suite = e.suite AND o.name = e.name AND o.id < e.id)
UNION ALL SELECT 'experiment_without_runs', id FROM experiment WHERE id NOT IN (SELECT experiment_id FROM experiment_run)
UNION ALL SELECT 'run_without_experiment', id FROM experiment_run WHERE experiment_id NOT IN (SELECT id FROM experiment)
UNION ALL SELECT 'run_superseded', id FROM experiment_run r
WHERE EXISTS (SELECT 1 FROM experiment_run o WHERE o.experiment_id = r.experiment_id AND o.run = r.run AND o.id > r.id)
UNION ALL SELECT 'run_failed', id FROM experiment_run WHERE exit_code <> 0
UNION ALL SELECT 'run_unfinished', id FROM experiment_run WHERE time IS NULL
UNION ALL SELECT 'run_unmonitored', id FROM experiment_run WHERE id NOT IN (SELECT experiment_run_id FROM experiment_event)
UNION ALL SELECT DISTINCT 'samples_without_run', experiment_run_id FROM experiment_event
WHERE experiment_run_id NOT IN (SELECT id FROM experiment_run)
