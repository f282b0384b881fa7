from pyspark.sql import functions as F

from tabmill.streaming.copies import deduplicate_stream
from tabmill.streaming.folders import replay_as_stream


def test_most_hot_key_duplicates_are_dropped_before_state_store(spark, tmp_path):
    skewed_df = spark.range(30_000).select(
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("id")
    )
    stream = deduplicate_stream(
        replay_as_stream(skewed_df, str(tmp_path / "landing")), "id"
    )
    output_rows = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: output_rows.extend(batch_df.collect())
    )
    query = writer.trigger(availableNow=True).start(
        checkpointLocation=str(tmp_path / "checkpoint")
    )
    query.awaitTermination()
    assert len(output_rows) == len(set(output_rows)) == 20_001
    state_operators = [progress.stateOperators[0] for progress in query.recentProgress]
    assert (
        sum(
            operator.customMetrics["numDroppedDuplicateRows"]
            for operator in state_operators
        )
        < 100
    )
