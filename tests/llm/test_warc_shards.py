"""How pages are dealt over shards, files and tasks. All pages here are made up."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from dealflow.llm import warc


def test_outlying_ids_do_not_fill_one_shard(spark, scratch, monkeypatch):
    monkeypatch.setattr(warc, "SHARD_BYTES", 100_000)
    ids = [-(10**18), *range(4_000), 10**18, 9 * 10**18]
    pages = spark.createDataFrame([(i, None, f"page {i}") for i in ids], "page_id bigint, url string, html string")
    manifest = warc.write_archives(pages, f"{scratch}/a", file_bytes=5_000)
    files = manifest.collect()
    shards = Counter(f.file.split("-")[0] for f in files)
    records = Counter()
    for f in files:
        records[f.file.split("-")[0]] += f.records
    assert sum(records.values()) == len(ids) and len(shards) > 15 and max(records.values()) < 500
    assert max(shards.values()) > 1  # files are closed by their compressed size
    back = warc.read_archives(manifest, f"{scratch}/a").withColumn("task", F.spark_partition_id())
    assert back.select("task").distinct().count() > 10
    assert sorted(r.page_id for r in back.collect()) == ids


def test_cells_follow_the_order_of_the_ids(spark):
    ids = sorted({k**5 for k in range(-300, 300)} | {2**62 + k for k in range(50)})
    frame = spark.createDataFrame([(i,) for i in ids], "page_id bigint")
    cells = [r.cell for r in frame.withColumn("cell", warc.cell_of(frame)).orderBy("page_id").collect()]
    assert cells == sorted(cells) and len(set(cells)) > 500
    again = frame.repartition(7)
    assert cells == [r.cell for r in again.withColumn("cell", warc.cell_of(again)).orderBy("page_id").collect()]


def test_repeated_pages_refer_to_the_first(spark, scratch):
    pages = spark.createDataFrame([(1, "u", "same"), (1, "u", "same"), (2, "v", "same")], "page_id bigint, url string, html string")
    back = warc.read_archives(warc.write_archives(pages, f"{scratch}/r"), f"{scratch}/r").collect()
    assert sorted((r.page_id, r.record_type) for r in back) == [(1, "response"), (1, "revisit"), (2, "revisit")]
