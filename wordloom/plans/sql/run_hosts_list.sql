-- run_hosts_list: what the query returns, in the DuckDB dialect; the input tables are views named after them.
SELECT experiment_run_id, array_to_string(list_sort(list_distinct(list(host))), ' ') AS hosts,
       count(DISTINCT host)::BIGINT AS n_hosts FROM experiment_event GROUP BY experiment_run_id
