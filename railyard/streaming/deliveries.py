"""Dropping redelivered messages from a stream, however late the copy arrives."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from railyard.executors import share_library
from railyard.operators.messages import POSITION


def first_deliveries(messages: DataFrame, span: int = 1 << 14) -> DataFrame:
    """The messages of a stream whose (topic, partition, offset) the query has not seen before.

    Spark's keyed state holds a bit for each offset, in maps of ``span`` offsets.
    A batch reads and writes the maps of its own offsets only, so its cost does
    not grow with the age of the stream.
    """
    share_library(messages.sparkSession)
    columns = messages.columns

    def keep(_, batches, state):
        seen = np.unpackbits(np.frombuffer(state.get[0], np.uint8)) if state.exists else np.zeros(span, np.uint8)
        for rows in batches:
            place = rows["offset"].to_numpy() % span
            new = ~rows["offset"].duplicated().to_numpy() & (seen[place] == 0)
            seen[place] = 1
            yield rows.loc[new, columns]
        state.update((np.packbits(seen).tobytes(),))

    return (messages.withColumn("_span", F.floor(F.col("offset") / span)).groupBy(*POSITION[:2], "_span")
            .applyInPandasWithState(keep, messages.schema, "seen binary", "append", GroupStateTimeout.NoTimeout))
