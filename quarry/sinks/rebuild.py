"""Rebuild a document table from captured JSON Lines output.

A capture may hold other text between the events, such as lines typed into the
same console.  A line is an event if it is one JSON object that has the
required fields and fits the columns; all other lines are set aside unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StringType, StructType

from quarry.operators.documents import latest_per_address
from quarry.operators.events import address
from quarry.sinks.jsonl import JSON_OPTIONS


def event_of(line: Column, schema: StructType, required: list[str]) -> Column:
    """The event on a line as a struct, or NULL where the line is none."""
    # as the only element of an array, an object with anything after it is malformed
    listed = F.concat(F.lit("["), line, F.lit("]"))
    typed = F.from_json(listed, ArrayType(schema), JSON_OPTIONS)
    given = F.from_json(listed, ArrayType(MapType(StringType(), StringType())), JSON_OPTIONS)
    event, texts = F.get(typed, F.lit(0)), F.get(given, F.lit(0))
    usable = F.size(typed) == 1
    for field in schema.names:
        # a value that doesn't fit its column's type is read as NULL
        usable &= event[field].isNotNull() if field in required else event[field].isNotNull() | texts[field].isNull()
    return F.when(usable, event)


def rebuild_documents(
    spark: SparkSession, capture: str, schema: StructType, key: str, order: str, index: str, doc_type: str,
    documents: str, set_aside: str,
) -> None:
    """Write the latest event of each ``key`` as a document to ``documents``
    and the lines that are no events to ``set_aside``.

    Both are new folders.  The event with the greatest ``order`` counts whole,
    its NULLs included; of equal ones any.
    """
    lines = spark.read.option("lineSep", "\n").text(capture)
    parsed = lines.select("value", event_of(F.col("value"), schema, [key, order]).alias("event"))
    events = parsed.where(F.col("event").isNotNull()).select("event.*")
    latest_per_address(address(events, index, doc_type, f"%{{{key}}}"), F.col(order)).write.parquet(documents)
    parsed.where(F.col("event").isNull()).select("value").write.text(set_aside)
