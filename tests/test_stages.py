"""Jobs leave their results behind, and none of the stages before them."""

import os

from conftest import series
from pyspark.sql import functions as F

from vitalspark.config import ForestConfig
from vitalspark.operators.forest import sample_trees
from vitalspark.plans import jobs
from vitalspark.session import checkpoint_dir


def tables(spark):
    d = f"{checkpoint_dir(spark)}/vitalspark"
    return set(os.listdir(d)) if os.path.isdir(d) else set()


def test_only_the_saved_result_remains(spark, tmp_path):
    series(spark, hr=[80.0, 81.0, 79.0, 300.0, 82.0]).write.parquet(f"{tmp_path}/vitals.parquet")
    before = tables(spark)
    rates = jobs.q_rate_of_change(spark, str(tmp_path))
    assert len(tables(spark) - before) == 1
    assert [r["heart_rate_roc"] for r in rates.orderBy("seq").collect()][:3] == [None, 1.0, -2.0]


def test_jobs_with_their_own_output_leave_no_stage(spark, tmp_path):
    series(spark, hr=[80.0, 81.0, 79.0]).write.parquet(f"{tmp_path}/vitals.parquet")
    before = tables(spark)
    assert jobs.q_clean_recordings(spark, str(tmp_path), out=f"{tmp_path}/out").count() == 3
    assert tables(spark) == before


def test_trees_draw_distinct_rows_from_the_whole_table(spark):
    rows = spark.range(5000).select(F.lit(1).alias("patient_id"), F.col("id").alias("seq"), F.array(F.col("id").cast("double")).alias("x"))
    drawn = sample_trees(rows, 5000, ForestConfig(n_trees=7, sample_size=64)).collect()
    trees = {t: [r["x"][0] for r in drawn if r["tree_id"] == t] for t in range(7)}
    assert len(drawn) == 7 * 64
    assert all(len(set(x)) == 64 for x in trees.values())
    assert len({tuple(sorted(x)) for x in trees.values()}) == 7


def test_small_tables_give_every_row_to_every_tree(spark):
    rows = spark.range(5).select(F.lit(1).alias("patient_id"), F.col("id").alias("seq"), F.array(F.col("id").cast("double")).alias("x"))
    assert sample_trees(rows, 5, ForestConfig(n_trees=3, sample_size=64)).count() == 15
