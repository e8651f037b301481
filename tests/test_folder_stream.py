from leadmend.streaming.core import file_stream, read_sink, run_until_caught_up


def test_stream_reads_a_table_stored_as_folder(spark, scratch):
    rows = spark.range(40)
    rows.repartition(4).write.parquet(f"{scratch}/in/wanted.parquet")
    rows.write.parquet(f"{scratch}/in/other.parquet")
    stream = file_stream(spark, f"{scratch}/in", rows.schema, "wanted.parquet")
    run_until_caught_up(stream, f"{scratch}/sink", f"{scratch}/state", output_mode="append")
    assert sorted(r.id for r in read_sink(spark, f"{scratch}/sink", rows.schema).collect()) == list(range(40))
