"""The stateful operator uses small Arrow batches, and the caller's Spark session keeps its own limit."""

from pyspark.sql.streaming import DataStreamWriter

from tests.building import at, session, write_tables
from tillbook.streaming.monitors import stream_visits

MAX_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def test_stream_visits_overrides_and_restores_arrow_batch_limit(
    spark, tmp_path, monkeypatch
):
    limits = []
    original_start = DataStreamWriter.start
    original_limit = spark.conf.get(MAX_BATCH_BYTES_KEY)

    def spy_start(writer):
        limits.append(spark.conf.get(MAX_BATCH_BYTES_KEY))
        return original_start(writer)

    monkeypatch.setattr(DataStreamWriter, "start", spy_start)
    commands = [
        row | {"entered_at": at(minutes=1)}
        for row in session(1, *[("deposit", "1", "5")] * 3)
    ]
    visits = stream_visits(spark, write_tables(tmp_path, commands=commands))
    assert [visit.n_commands for visit in visits.collect()] == [3]
    assert int(limits[0].removesuffix("b")) <= 2 << 20
    assert spark.conf.get(MAX_BATCH_BYTES_KEY) == original_limit
