"""What counts as a word: runs of anything but the six ASCII white-space characters."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


def utf8(text: str | None) -> bytes:
    """The text's bytes; none for NULL."""
    return (text or "").encode("utf-8", "surrogatepass")


def per_document(docs: DataFrame, schema: str, measure: Callable[[bytes], tuple], *keep: str) -> DataFrame:
    """One row per document: the columns ``keep``, then what ``measure`` returns for its whole text.

    ``schema`` names and types the measured columns. Texts travel in Arrow
    batches and are measured one at a time. If ``keep`` is a struct that has
    the text itself, it travels once.
    """
    whole = len(keep) == 1 and docs.schema[keep[0]].dataType.typeName() == "struct"
    source = docs.select(*keep) if whole else docs.select(*keep, F.col("text").alias("_text"))
    fields = StructType.fromDDL(schema)
    out = source.drop("_text").schema
    for field in fields:
        out = out.add(field)
    kept = len(keep)
    names, kinds = list(fields.names), [_arrow(field.dataType) for field in fields]

    def batches(stream: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in stream:
            texts = batch.column(batch.num_columns - 1)
            found = [measure(utf8(text.as_py())) for text in (texts.field("text") if whole else texts)]
            columns = [pa.array(x, kind) for x, kind in zip(zip(*found), kinds)] if found else [pa.array([], k) for k in kinds]
            yield pa.RecordBatch.from_arrays([*batch.columns[:kept], *columns], names=[*batch.schema.names[:kept], *names])

    return source.mapInArrow(batches, out)


def _arrow(kind) -> pa.DataType:
    return {"bigint": pa.int64(), "int": pa.int32(), "double": pa.float64(), "string": pa.string(), "boolean": pa.bool_()}[
        kind.simpleString()
    ]
