"""Structured Streaming jobs over arriving vendor rows.

All three read a folder of Parquet files as a file stream and keep their
progress in a checkpoint folder, so a stopped job restarts where it left off.
Sinks write one folder per micro-batch id with overwrite semantics: a batch
replayed after a failure rewrites the same folder, so output is exactly once.

* ``upsert_rounds``: a table keyed by round UUID where the row with the
  latest ``created_at`` wins (then the larger amount, NULL lowest), whatever
  the arrival order or batch sizes. The table lies in hash buckets; a batch
  rewrites those it touches, and a small manifest names the current files of
  each bucket. So a read costs the same after any number of batches.
* ``region_year_totals``: streaming deduplication by UUID, then round counts
  and disclosed totals per (target region, year). No watermark is set, since
  rows may arrive years late and none may be dropped; the result table is
  small (regions x years), so each batch writes it whole.
* ``dedup_investments``: appends only rows not seen before (all columns equal,
  NULL equal to NULL).

State grows with the distinct keys seen; on a cluster use the RocksDB state
store (``spark.sql.streaming.stateStore.providerClass``).
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealflow.config import DEFAULT, StudyConfig
from dealflow.functions.columns import region_of, to_millions
from dealflow.session import work_dir
from dealflow.sources.tables import RAW_COLUMNS, ddl_schema, table_path


def stream_source(
    spark: SparkSession, path: str, name: str, glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A file stream of table ``name`` from the Parquet files in folder ``path`` (optionally glob-filtered)."""
    r = spark.readStream.schema(ddl_schema(name))
    if glob:
        r = r.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.parquet(path)


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A file stream of table ``name`` of a table folder, be it one file or a folder of them."""
    # A stream reads a single file only if a pattern names it.
    folder, table = table_path(root, name).rsplit("/", 1)
    return stream_source(spark, f"{folder}/{{{table}}}", name)


def _batch_writer(path: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")

    return write


def _run(writer, checkpoint: str, available_now: bool = True, mode: str = "append") -> StreamingQuery:
    w = writer.outputMode(mode).option("checkpointLocation", checkpoint)
    w = w.trigger(availableNow=True) if available_now else w.trigger(processingTime="10 seconds")
    return w.start()


# ------------------------------------------------------------------- upsert

ROUND_COLUMNS = [c for c, _ in RAW_COLUMNS["funding_rounds"]]


def _winner_key() -> F.Column:
    """Ordering of competing versions of a round: latest record time, then larger amount (NULL lowest)."""
    return F.struct(
        F.col("created_at").alias("_t"),
        F.col("raised_amount_usd").isNotNull().alias("_has"),
        F.col("raised_amount_usd").alias("_amt"),
        F.struct(*[F.col(c) for c in ROUND_COLUMNS]).alias("_row"),
    )


def latest_per_uuid(rows: DataFrame) -> DataFrame:
    """One row per UUID: the winning version."""
    best = rows.groupBy("uuid").agg(F.max(_winner_key()).alias("_w"))
    return best.select(*[F.col(f"_w._row.{c}").alias(c) for c in ROUND_COLUMNS])


# Hash buckets of a new table. A batch rewrites a bucket as a whole, so one should hold a few hundred MB at most.
BUCKETS = 64


def _newest_manifest(spark: SparkSession, table: str, before: int | None = None) -> tuple[int, dict[int, int], int]:
    """Place, files (bucket to batch) and number of buckets of the newest manifest, of a batch earlier than ``before``."""
    schema = "bucket int, batch bigint, buckets int, written_by bigint"
    newest = (-1, 1, {}, 0)
    for place in (0, 1):
        try:
            rows = spark.read.schema(schema).parquet(f"{table}/manifest_{place}").collect()
        except AnalysisException as e:
            if e.getCondition() != "PATH_NOT_FOUND":
                raise
            continue
        if rows and (before is None or rows[0].written_by < before):
            newest = max(newest, (rows[0].written_by, place, {r.bucket: r.batch for r in rows}, rows[0].buckets), key=lambda m: m[0])
    return newest[1:]


def _current_rows(spark: SparkSession, table: str, files: dict[int, int]) -> DataFrame:
    schema = ddl_schema("funding_rounds")
    if not files:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{table}/data/batch={n}/bucket={b}" for b, n in sorted(files.items())])


def upsert_rounds(
    stream: DataFrame, table: str, checkpoint: str, available_now: bool = True, buckets: int = BUCKETS
) -> StreamingQuery:
    """Start the upsert of a stream of funding rounds into ``table``.

    A batch writes new files for the buckets that it touches and then a new
    manifest, which makes them current. The two newest manifests are kept, so a
    batch that is repeated after a failure starts from the state before it.
    Replaced files stay, as readers may still hold them. ``buckets`` counts for a
    new table only.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        place, files, known = _newest_manifest(spark, table, before=batch_id)
        total = known or buckets
        bucket = F.pmod(F.xxhash64("uuid"), F.lit(total)).cast("int")
        batch = batch.persist()
        touched = [r.bucket for r in batch.select(bucket.alias("bucket")).distinct().collect()]
        if touched:
            old = _current_rows(spark, table, {b: files[b] for b in touched if b in files})
            merged = latest_per_uuid(batch.unionByName(old)).withColumn("bucket", bucket)
            merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(f"{table}/data/batch={batch_id}")
            rows = [(b, n, total, batch_id) for b, n in (files | dict.fromkeys(touched, batch_id)).items()]
            manifest = spark.createDataFrame(rows, "bucket int, batch bigint, buckets int, written_by bigint")
            manifest.coalesce(1).write.mode("overwrite").parquet(f"{table}/manifest_{1 - place}")
        batch.unpersist()

    return _run(stream.writeStream.foreachBatch(write), checkpoint, available_now)


def read_upserted(spark: SparkSession, table: str) -> DataFrame:
    """The upserted table: one row per UUID."""
    return _current_rows(spark, table, _newest_manifest(spark, table)[1])


def round_stream_upsert(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None
) -> DataFrame:
    """Upsert the funding-round stream into a table keyed by round UUID and return the table."""
    out = out or work_dir(spark, "round_upsert")
    q = upsert_rounds(table_stream(spark, root, "funding_rounds"), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return read_upserted(spark, f"{out}/table")


# ------------------------------------------------------- region-year totals


def region_year_totals_stream(stream: DataFrame, cfg: StudyConfig = DEFAULT) -> DataFrame:
    """Streaming aggregation of distinct equity rounds per (target region, year), late rows included."""
    r = stream.where(F.col("investment_type").isin(list(cfg.equity_types)) & F.col("announced_on").isNotNull())
    r = r.dropDuplicates(["uuid"])
    late = F.col("created_at") > (F.col("announced_on").cast("timestamp_ntz") + F.expr("INTERVAL 365 DAYS"))
    return r.groupBy(region_of("country_code").alias("target_region"), F.year("announced_on").alias("year")).agg(
        F.count(F.lit(1)).alias("rounds"),
        F.coalesce(F.sum(to_millions("raised_amount_usd", 1)), F.lit(0.0)).alias("disclosed_musd"),
        F.sum(late.cast("long")).alias("late_rows"),
    )


def run_region_year_totals(stream: DataFrame, out: str, checkpoint: str, cfg: StudyConfig = DEFAULT,
                           available_now: bool = True) -> StreamingQuery:
    agg = region_year_totals_stream(stream, cfg)
    return _run(agg.writeStream.foreachBatch(_batch_writer(f"{out}/result")), checkpoint, available_now, "complete")


def read_region_year_totals(spark: SparkSession, out: str) -> DataFrame:
    """The totals of the newest committed batch, with the count of rows recorded over a year late."""
    res = spark.read.parquet(f"{out}/result")
    newest = res.agg(F.max("batch_id")).first()[0]
    return res.where(F.col("batch_id") == F.lit(newest)).drop("batch_id")


def streaming_region_year_totals(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None
) -> DataFrame:
    """Round counts and disclosed totals by target region and year, maintained over the round stream."""
    out = out or work_dir(spark, "region_year_stream")
    q = run_region_year_totals(table_stream(spark, root, "funding_rounds"), out, f"{out}/checkpoint", cfg)
    q.awaitTermination()
    return read_region_year_totals(spark, out).select(
        "target_region", F.col("year").cast("int").alias("year"), F.col("rounds").cast("long").alias("rounds"),
        "disclosed_musd",
    )


# ---------------------------------------------------------------- dedupe

INVESTMENT_COLUMNS = [c for c, _ in RAW_COLUMNS["investments"]]


def dedup_investments(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append only investment rows not seen before to ``table``. The state keeps a 128-bit digest of each row seen."""
    seen = F.unhex(F.md5(F.to_json(F.struct(*INVESTMENT_COLUMNS))))
    new_rows = stream.withColumn("_seen", seen).dropDuplicates(["_seen"]).drop("_seen")
    return _run(new_rows.writeStream.foreachBatch(_batch_writer(table)), checkpoint, available_now)


def read_deduplicated(spark: SparkSession, table: str) -> DataFrame:
    return spark.read.schema(ddl_schema("investments") + ", batch_id bigint").parquet(table).drop("batch_id")


def investments_stream_dedup(
    spark: SparkSession, root: str, cfg: StudyConfig = DEFAULT, out: str | None = None
) -> DataFrame:
    """Append arriving investment rows to a deduplicated table, exactly once across restarts."""
    out = out or work_dir(spark, "investments_dedup")
    q = dedup_investments(table_stream(spark, root, "investments"), f"{out}/table", f"{out}/checkpoint")
    q.awaitTermination()
    return read_deduplicated(spark, f"{out}/table")


ROUND_STREAM_UPSERT_SQL = """
SELECT * FROM (SELECT DISTINCT * FROM funding_rounds)
QUALIFY row_number() OVER (PARTITION BY uuid ORDER BY created_at DESC, raised_amount_usd DESC NULLS LAST) = 1
"""

STREAMING_REGION_YEAR_TOTALS_SQL = """
WITH r AS (
  SELECT DISTINCT * FROM funding_rounds
  WHERE investment_type IN ('series_a', 'seed', 'angel', 'series_unknown', 'private_equity', 'series_d', 'series_b',
    'convertible_note', 'undisclosed', 'pre_seed', 'corporate_round', 'series_c', 'series_e', 'series_i', 'series_f',
    'series_g', 'series_h', 'series_j') AND announced_on IS NOT NULL
)
SELECT CASE WHEN country_code = 'USA' THEN 'USA' WHEN country_code IN ('CHN', 'HKG') THEN 'China'
            WHEN country_code IS NULL THEN 'Unknown' ELSE 'ROW' END AS target_region,
       CAST(year(announced_on) AS INTEGER) AS year, count(DISTINCT uuid) AS rounds,
       coalesce(sum(raised_amount_usd / 1e6), 0.0) AS disclosed_musd
FROM r GROUP BY ALL
"""

INVESTMENTS_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM investments"
