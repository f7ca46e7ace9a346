"""Reading the results tables over JDBC, from an embedded (in-process) Derby
database the test fills from the sf0.001 tables."""

import os

from compare import normalize, same_bag, spark_rows

from wordloom.sources.jdbc import read_results
from wordloom.sources.tables import read_table

DERBY = {"driver": "org.apache.derby.jdbc.EmbeddedDriver"}


def test_read_results_round_trip(spark, data_dir, tmp_path):
    root = os.path.join(data_dir, "sf0.001")
    url = f"jdbc:derby:{tmp_path / 'results'};create=true"
    names = ("experiment", "experiment_run", "experiment_event")
    for name in names:
        read_table(spark, root, name).write.jdbc(url, name, mode="overwrite", properties=DERBY)
    got = read_results(spark, url, DERBY, partitions=4)
    for name, df in zip(names, got):
        want = read_table(spark, root, name)
        assert df.schema == want.schema
        assert same_bag(normalize(spark_rows(df)), normalize(spark_rows(want)))
    assert got[2].rdd.getNumPartitions() == 4
