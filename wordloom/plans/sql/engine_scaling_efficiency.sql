-- engine_scaling_efficiency: what the query returns, in the DuckDB dialect; the input tables are views named after them.
WITH t AS (SELECT e.suite, regexp_extract(e.name, '^wc\.(flink|spark)\.top([0-9]{1,9})$', 1) AS engine,
                  regexp_extract(e.name, '^wc\.(flink|spark)\.top([0-9]{1,9})$', 2)::INTEGER AS hosts, r.time
           FROM scaleout_experiment e JOIN scaleout_run r ON e.id = r.experiment_id
           WHERE regexp_full_match(e.name, 'wc\.(flink|spark)\.top[0-9]{1,9}') AND r.time IS NOT NULL),
g AS (SELECT suite, engine, hosts, count(*) AS runs, median(time)::DOUBLE AS runtime_ms FROM t GROUP BY suite, engine, hosts),
b AS (SELECT suite, engine, min(hosts) AS base_hosts, arg_min(runtime_ms, hosts) AS base_ms FROM g GROUP BY suite, engine)
SELECT g.suite, g.engine, g.hosts, g.runs, g.runtime_ms, b.base_hosts,
       CASE WHEN g.runtime_ms <> 0 THEN b.base_ms / g.runtime_ms END AS efficiency
FROM g JOIN b ON g.suite = b.suite AND g.engine = b.engine
