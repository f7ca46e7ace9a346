-- runtime_report: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT e.suite, e.name, min(r.time) AS min_time, max(r.time) AS max_time,
       (sum(r.time) - min(r.time) - max(r.time))::BIGINT AS trimmed_sum
FROM experiment e JOIN experiment_run r ON e.id = r.experiment_id GROUP BY e.suite, e.name ORDER BY e.suite, e.name
