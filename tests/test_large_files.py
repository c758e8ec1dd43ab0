from pyspark.sql import functions as F

from feedload.session import freed_shuffles
from feedload.sources.feeds import LINES_TOGETHER, lines_by_file, lines_of, together


def test_lines_of_chosen_files_are_not_moved(spark, large_tables):
    lines = spark.range(100).select((F.col("id") % 5).alias("file_id"), F.lit("{}").alias("body"))
    chosen = lines_of(lines, spark.createDataFrame([(1,), (1,), (3,)], "file_id long"))
    assert "SortMergeJoin" not in chosen._jdf.queryExecution().executedPlan().toString()
    assert chosen.count() == 40


def test_only_very_large_files_are_dealt_out_in_parts(spark, large_tables):
    large = spark.range(6 * LINES_TOGETHER).select(F.lit(1).alias("file_id"), F.col("id").alias("line_no"))
    small = spark.range(200).select(F.lit(2).alias("file_id"), F.col("id").alias("line_no"))
    dealt = lines_by_file(large.union(small), spark.createDataFrame([(1,), (2,)], "file_id int"))
    tasks = dealt.select("file_id", F.spark_partition_id().alias("task")).distinct().collect()
    assert sum(r.file_id == 1 for r in tasks) > 1 and sum(r.file_id == 2 for r in tasks) == 1


def test_lines_of_a_very_large_file_are_joined_by_many_tasks(spark, large_tables):
    n = 12 * LINES_TOGETHER
    lines = spark.range(n + 200).select(F.col("id").alias("line_id"), F.when(F.col("id") < n, 1).otherwise(2).alias("file_id"))
    files = spark.createDataFrame([(1, "a", "s3://b/1"), (1, "b", "s3://b/1"), (2, "a", "s3://b/2"), (3, "a", "s3://b/3")], "file_id int, route string, path string")
    joined = together(lines, files).withColumn("task", F.spark_partition_id())
    counts = joined.groupBy("file_id", "route", "path").agg(F.count("*"), F.count_distinct("line_id"), F.count_distinct("task")).collect()
    assert {tuple(r)[:5] for r in counts} == {(1, "a", "s3://b/1", n, n), (1, "b", "s3://b/1", n, n), (2, "a", "s3://b/2", 200, 200)}
    assert {r.file_id: r[5] > 1 for r in counts} == {1: True, 2: False}


def test_shuffle_files_go_when_a_query_ends(spark):
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key)
    with freed_shuffles(spark):
        assert spark.conf.get(key) == "true"
    assert spark.conf.get(key) == before
