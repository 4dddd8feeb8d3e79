"""Tests that Arrow batch and Parquet page sizes stay bounded without truncating long rows."""

import pyarrow as pa

from dealwake.llm.texts import ARROW_BATCH_BYTES, ARROW_BATCH_SETTING, use_small_batches


def test_limits_arrow_batch_size_without_truncating_texts(spark):
    def measure_batch_sizes(batches):
        for batch in batches:
            yield pa.record_batch({"size": [sum(map(len, batch["text"].to_pylist()))]})

    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(0, 300, 1, 1).selectExpr("repeat('x', 100000) AS text")
    sizes = [
        size
        for (size,) in texts_df.mapInArrow(measure_batch_sizes, "size bigint").collect()
    ]
    assert sum(sizes) == 30_000_000 and max(sizes) <= ARROW_BATCH_BYTES + 100_000


def test_limits_parquet_page_size_when_long_rows_follow_short_rows(spark, tmp_path):
    session = spark.newSession()
    use_small_batches(session)
    texts_df = session.range(0, 3000, 1, 1).selectExpr(
        "concat(id, repeat('x', if(id < 200, 1, 8000))) AS text"
    )
    texts_df.write.parquet(str(tmp_path / "rows"), compression="none")

    (parquet_file,) = (tmp_path / "rows").glob("*.parquet")
    apache = spark._jvm.org.apache
    reader = apache.parquet.hadoop.ParquetFileReader.open(
        spark._jsc.hadoopConfiguration(), apache.hadoop.fs.Path(str(parquet_file))
    )
    offset_index = reader.readOffsetIndex(reader.getRowGroups()[0].getColumns()[0])
    reader.close()
    sizes = [
        offset_index.getCompressedPageSize(page)
        for page in range(offset_index.getPageCount())
    ]
    assert sum(sizes) > 22_000_000 and max(sizes) < 2_000_000


def test_preserves_existing_session_batch_limit(spark, configure):
    configure(ARROW_BATCH_SETTING, 12345)
    use_small_batches(spark)
    assert spark.conf.get(ARROW_BATCH_SETTING) == "12345"
