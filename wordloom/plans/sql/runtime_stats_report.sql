-- runtime_stats_report: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT e.name, e.suite,
       round(avg(r.time)::DECIMAL(30, 4) / 1000, 2)::DECIMAL(18, 2) AS avg_s,
       median(r.time / 1000.0::DOUBLE) AS median_s, max(r.time / 1000.0::DOUBLE) AS max_s,
       min(r.time / 1000.0::DOUBLE) AS min_s, count(*)::BIGINT AS n_runs
FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id GROUP BY e.suite, e.name ORDER BY e.name, e.suite
