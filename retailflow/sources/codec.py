"""Whole-column JSON codecs for topics carried as text (for example from Kafka).

``decode_payload`` turns an envelope with a JSON ``value`` into the flat
typed payload columns of a topic; ``encode_payload`` does the reverse for
outputs.  Times are written and read as ``yyyy-MM-dd HH:mm:ss``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from retailflow.functions.time import format_wall_clock
from retailflow.schemas import PAYLOAD_DDL

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
ENVELOPE = ["src_partition", "src_offset", "record_ts", "key", "tombstone"]


def payload_schema(table: str) -> T.StructType:
    """Payload columns of a topic as a schema."""
    return T.StructType.fromDDL(PAYLOAD_DDL[table])


def decode_payload(raw: DataFrame, table: str, strict: bool = False,
                   missing_numbers_as_zero: bool = True) -> DataFrame:
    """Decode ``value`` into the topic's payload columns.

    Malformed JSON fails the job.  Unknown fields are ignored, or fail it
    when ``strict``.  A tombstone (null value) gives null payload columns.
    With ``missing_numbers_as_zero`` a missing or null integer field reads
    as 0 on live records, as a reader into primitive fields does.
    """
    schema = payload_schema(table)
    options = {"mode": "FAILFAST", "timestampNTZFormat": TIME_FORMAT,
               "timestampFormat": TIME_FORMAT}
    parsed = F.from_json(F.col("value"), schema, options)
    out = raw.withColumn("_payload", parsed)
    if strict:
        names = F.array(*[F.lit(f.name) for f in schema.fields])
        unknown = F.array_except(F.json_object_keys("value"), names)
        out = out.withColumn("_payload", F.when(
            F.size(unknown) > 0,
            F.raise_error(F.concat(F.lit("unknown field in record "),
                                   F.col("src_partition").cast("string"), F.lit("/"),
                                   F.col("src_offset").cast("string"))).cast(schema))
            .otherwise(F.col("_payload")))
    cols = []
    for f in schema.fields:
        c = F.col(f"_payload.{f.name}")
        if missing_numbers_as_zero and isinstance(f.dataType, (T.IntegerType, T.LongType)):
            c = F.when(F.col("value").isNotNull(), F.coalesce(c, F.lit(0).cast(f.dataType)))
        cols.append(c.alias(f.name))
    return out.select(*[c for c in ENVELOPE if c in raw.columns], *cols)


def encode_payload(df: DataFrame, fields: Sequence[str | Column],
                   names: Mapping[str, str] | None = None, out: str = "value") -> DataFrame:
    """Encode ``fields`` as compact JSON text in ``out``, nulls written as null.

    ``names`` renames fields in the JSON only (for example a message field
    spelled differently from the column).
    """
    names = names or {}
    cols = []
    for f in fields:
        c = F.col(f) if isinstance(f, str) else f
        name = f if isinstance(f, str) else None
        if name is not None and isinstance(df.schema[name].dataType, T.TimestampNTZType):
            c = format_wall_clock(c)
        cols.append(c.alias(names.get(name, name)) if name is not None else c)
    envelope = [c for c in ("src_partition", "src_offset", "key") if c in df.columns]
    text = F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})
    return df.select(*envelope, text.alias(out))
