from pyspark.sql import functions as F

from halfstar.llm import copies
from tests.comparison import assert_rows_equal


def test_hot_key_is_split_across_tasks_and_keeps_single_leader(spark, monkeypatch):
    group_sizes = []
    original_materialize = copies.materialize_as_table

    def materialize_spy(df):
        group_sizes.extend(
            row["count"] for row in df.groupBy("key", "piece").count().collect()
        )
        return original_materialize(df)

    monkeypatch.setattr(copies, "materialize_as_table", materialize_spy)
    group_id = F.expr(
        "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id div 6 ELSE 10000 + id END"
    )
    skewed_df = spark.range(3000).select(
        F.xxhash64(group_id).alias("key"), F.col("id").alias("text_no")
    )
    single_text_df = spark.range(500).selectExpr("7L AS key", "9999L AS text_no")
    collisions = copies.find_key_collisions(
        skewed_df.union(single_text_df), skewed_df.union(single_text_df), "text_no"
    )

    expected = [
        (i, 0 if i % 3 == 0 else i - i % 6 + 1) for i in range(3000) if i % 3 < 2
    ]
    assert_rows_equal(
        collisions.select("text_no", F.col("leader.text_no").alias("leader")), expected
    )
    assert max(group_sizes) < 600
