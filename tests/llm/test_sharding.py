import re
import zlib
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql.functions import col, lit, spark_partition_id

from tests.llm.corpora import make_documents_df, read_rows
from tests.support.compare import assert_matches_sql, assert_same_rows, collect_rows
from wardflow.llm.jobs import shard_report
from wardflow.llm.prefix_sums import compute_prefix_sums
from wardflow.llm.sharding import assign_shards, write_shards


def test_report_matches_sql_and_uses_no_python_udfs(spark, sample_dir):
    report = shard_report(spark, sample_dir)
    assignments = report.select("doc_id", "size", "shard", "slot")
    assert_matches_sql(assignments, "byte_balanced_shards", sample_dir)
    assert not re.search("Python|Arrow|Pandas", report._jdf.queryExecution().toString())


def test_shards_are_contiguous_gapless_and_balanced(spark, corpus):
    assignments = sorted(
        shard_report(spark, corpus).collect(), key=lambda row: (row.shard, row.slot)
    )
    texts = [(doc_id, (text or "").encode()) for doc_id, text in read_rows(corpus)]
    expected = [
        (doc_id, len(text) + 8, zlib.crc32(text), "bytes") for doc_id, text in texts
    ]
    assert_same_rows([row[:4] for row in assignments], expected)

    sort_keys = [(row.doc_id is None, row.doc_id) for row in assignments]
    assert sort_keys == sorted(sort_keys)
    sizes, row_counts = Counter(), Counter()
    for row in assignments:
        assert row.slot == row_counts[row.shard] and 0 <= row.shard < 24
        row_counts[row.shard] += 1
        sizes[row.shard] += row.size
    max_record_size = max((row.size for row in assignments), default=0)
    assert all(
        abs(sizes[shard] - sizes.total() / 24) <= max_record_size for shard in range(24)
    )


def test_record_is_assigned_to_shard_by_byte_midpoint(spark):
    rows = [(1, "a" * 32), (2, "b" * 10), (3, "c" * 2), (4, "d" * 24)]
    assignments = assign_shards(make_documents_df(spark, rows), 2).select(
        "doc_id", "shard", "slot"
    )
    assert sorted(collect_rows(assignments)) == [
        (1, 0, 0),
        (2, 0, 1),
        (3, 1, 0),
        (4, 1, 1),
    ]


def test_each_shard_is_written_as_one_ordered_file(spark, tmp_path):
    rows = [(i, f"text {i}") for i in range(30)]
    write_shards(
        make_documents_df(spark, rows),
        str(tmp_path / "shards"),
        3,
        order=[-col("doc_id")],
    )
    files = sorted(tmp_path.glob("shards/shard=*/*.parquet"))
    assert len(files) == 3
    texts = [
        text
        for file in files
        for text in pq.ParquetFile(file).read()["text"].to_pylist()
    ]
    assert texts == [text for _, text in reversed(rows)]


def test_prefix_sums_distribute_tied_rows_across_partitions(spark, as_on_a_cluster):
    df = spark.range(400).select(lit(3).alias("n"))
    result, totals = compute_prefix_sums(df, [col("n")], {"before": col("n")})
    result_rows = collect_rows(result.select("before", spark_partition_id()))
    assert totals == {"before": 1200}
    assert sorted(prefix_sum for prefix_sum, _ in result_rows) == list(
        range(0, 1200, 3)
    )
    assert max(Counter(partition_id for _, partition_id in result_rows).values()) <= 100
