"""Topic-to-file smoke stream: passenger id and price of every message.

Stateless: no watermark, window, filter or deduplication, so repeated payloads
give repeated rows. Only the two fields are read; a message that is not a JSON
object, or whose two fields do not read, is skipped. The query keeps its own
source position in its checkpoint, apart from the metric streams.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ridepulse.functions.decode import project_passenger_price
from ridepulse.streaming.sinks import DEBUG_TRIGGER, start_json_sink


def start_debug_projection(messages: DataFrame, sink: str, checkpoint: str,
                           trigger: dict | None = None) -> StreamingQuery:
    return start_json_sink(project_passenger_price(messages), sink, checkpoint,
                           trigger or DEBUG_TRIGGER, name=None)
