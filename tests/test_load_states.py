import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from wordloom import catalog


def test_state_shares_sum_to_one(spark, data_dir):
    shares = catalog.run_load_state_share(spark, os.path.join(data_dir, "sf0.001"))
    sums = shares.groupBy("experiment_run_id", "host").agg(F.sum("share").alias("s")).collect()
    assert sums and all(abs(r.s - 1.0) < 1e-9 for r in sums)
