from hoopmart.llm.corpus import BATCH_BYTES, BATCH_BYTES_CONFIG_KEY, map_batches

ROW_BYTES = 2**16


def collect_batch_sizes(spark) -> list[int]:
    df = spark.range(300, numPartitions=1).selectExpr(
        f"repeat('x', {ROW_BYTES}) AS text"
    )
    sizes_df = map_batches(
        df, lambda batches: ([[len(batch)]] for batch in batches), "n long"
    )
    return [row.n for row in sizes_df.collect()]


def test_kernel_receives_all_rows_in_bounded_batches(spark):
    spark.conf.unset(BATCH_BYTES_CONFIG_KEY)
    sizes = collect_batch_sizes(spark)
    assert sum(sizes) == 300 and max(sizes) <= BATCH_BYTES // ROW_BYTES + 1


def test_respects_configured_batch_size(spark, configure):
    configure({BATCH_BYTES_CONFIG_KEY: str(2**26)})
    assert collect_batch_sizes(spark) == [300]
