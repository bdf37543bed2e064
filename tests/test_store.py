"""Stored results are found again for the same data, and never for other data."""

from memberlapse.plans.jobs import model_root
from memberlapse.sources.store import data_version
from memberlapse.sources.tables import Tables


def test_rewritten_folder_is_another_version(spark, tmp_path):
    path = f"{tmp_path}/tables/t.parquet"
    spark.range(3).write.parquet(path)
    first = data_version(spark, f"{tmp_path}/tables")
    assert first == data_version(spark, f"{tmp_path}/tables")
    frame = spark.read.parquet(path)
    before = model_root(spark, {"t": frame}, "boosted_trees")
    assert before == model_root(spark, {"t": frame}, "boosted_trees")
    spark.range(4).write.mode("overwrite").parquet(path)
    assert data_version(spark, f"{tmp_path}/tables") != first
    assert model_root(spark, {"t": spark.read.parquet(path)}, "boosted_trees") != before


def test_named_versions_and_replaced_tables(spark, tmp_path):
    spark.range(3).write.parquet(f"{tmp_path}/t.parquet")
    tables = Tables(spark, str(tmp_path))
    other = tables.with_frames(member_dim=spark.range(1))
    assert data_version(spark, tables) == data_version(spark, str(tmp_path)) != data_version(spark, other)
    named = [Tables.of(spark, t=spark.range(n)).as_version("August") for n in (1, 2)]
    assert len({model_root(spark, t, "boosted_trees") for t in named}) == 1
