"""Events: labelling, merging sources and addressing them as documents.

An event is a row from any source.  ``label_source`` fills ``type`` with the
source's label unless the row carries its own; ``merge_sources`` is a UNION
ALL by column name with NULL padding; ``address`` adds the ``_index``,
``_type`` and ``_id`` of the document an event becomes, rendering ``_id`` from
a template such as ``'%{id}'``.
"""

from __future__ import annotations

import re
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PLACEHOLDER = re.compile(r"%\{([^}]+)\}")


def label_source(events: DataFrame, label: str) -> DataFrame:
    """``type`` becomes the row's own type when not NULL, else ``label``."""
    own = F.col("type") if "type" in events.columns else F.lit(None).cast("string")
    return events.withColumn("type", F.coalesce(own, F.lit(label)))


def merge_sources(*frames: DataFrame) -> DataFrame:
    """UNION ALL matching columns by name; missing columns are NULL."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)


def render_template(events: DataFrame, template: str, on_missing: str = "error") -> Column:
    """Column with ``%{field}`` placeholders replaced by the field's text.

    ``on_missing`` decides what happens where the field is absent or NULL:
    'literal' keeps the placeholder text, 'error' fails the query.
    """
    if on_missing not in ("literal", "error"):
        raise ValueError("on_missing must be 'literal' or 'error'")
    pieces: list[Column] = []
    pos = 0
    for m in _PLACEHOLDER.finditer(template):
        if m.start() > pos:
            pieces.append(F.lit(template[pos : m.start()]))
        field, placeholder = m.group(1), m.group(0)
        value = F.col(field).cast("string") if field in events.columns else F.lit(None).cast("string")
        if on_missing == "literal":
            pieces.append(F.coalesce(value, F.lit(placeholder)))
        else:
            pieces.append(
                F.when(value.isNull(), F.raise_error(F.lit(f"document key field '{field}' is missing")))
                .otherwise(value)
            )
        pos = m.end()
    if pos < len(template):
        pieces.append(F.lit(template[pos:]))
    return F.concat(*pieces) if pieces else F.lit("")


def address(events: DataFrame, index: str, doc_type: str, id_template: str, on_missing: str = "error") -> DataFrame:
    """Add ``_index``, ``_type`` and the rendered ``_id``."""
    return events.select(
        F.lit(index).alias("_index"),
        F.lit(doc_type).alias("_type"),
        render_template(events, id_template, on_missing).alias("_id"),
        "*",
    )


def envelope(events: DataFrame, source_type: str | None = None, ingest_time: Column | None = None) -> DataFrame:
    """Wrap rows as events: lower-cased column names plus ``@timestamp``
    (ingest time, defaulting to now) and ``@version``."""
    renamed = events.toDF(*[c.lower() for c in events.columns])
    out = renamed.withColumns(
        {
            "@timestamp": ingest_time if ingest_time is not None else F.current_timestamp(),
            "@version": F.lit("1"),
        }
    )
    return label_source(out, source_type) if source_type else out
