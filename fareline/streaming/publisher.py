"""Publish ride events to the topic."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from fareline.operators.messages import encode_events
from fareline.sources.topics import Topic
from fareline.streaming.sinks import start


def publish_events(events: DataFrame, topic: Topic) -> None:
    """Publish each ride event in a batch DataFrame as one JSON message."""
    topic.publish(encode_events(events))


def relay_events(
    events: DataFrame, topic: Topic, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Publish a stream of ride events to the topic with at-least-once delivery."""
    writer = events.writeStream.foreachBatch(
        lambda batch_df, _: publish_events(batch_df, topic)
    )
    return start(writer, checkpoint, every)
