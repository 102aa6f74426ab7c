"""JSON encoding and decoding of quote messages.

Encoding runs inside the JVM, and so does the reading of ordinary records: those with
every key of a known layout once, in its order, and plain values of the right types.
All other texts go to the exact reader, :mod:`tickframe.functions.json_text`. Batch and
stream are read alike. There are two views of a text:

* **permissive**: what a stream consumer stores. A ``NaN`` token is a number, a
  repeated key keeps its last value, and a field of the wrong type is NULL while
  the other fields survive.
* **strict**: RFC 8259, one value, no ``NaN`` or ``Infinity`` tokens and no key
  twice in one object.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickframe.functions.json_text import read_texts
from tickframe.schema import BODY_SCHEMA, QUOTE_FIELDS, QUOTE_SCHEMA
from tickframe.session import ship_package

# Furthest epoch millisecond whose microseconds fit a timestamp.
LAST_MILLI = (2**63 - 1) // 1000


def utf8_text(value: Column) -> Column:
    """Binary message value as text; bytes that are not UTF-8 become U+FFFD."""
    return F.make_valid_utf8(value.cast("string"))


# Values that both readers take alike, by type. Others, such as 5.0 for an integer or -0, are left to the exact reader.
PLAIN_VALUES = {
    T.StringType(): r'"[^"\\\p{Cntrl}]*+"',
    T.LongType(): "(?:0|-?[1-9][0-9]{0,17})",
    T.DoubleType(): r"(?:0|-?[1-9][0-9]{0,14})(?:\.[0-9]{1,20})?(?:[eE][+-]?[0-9]{1,2})?",
}


def ordinary_pattern(layout: T.StructType) -> str:
    """Pattern of a JSON object with exactly the keys of ``layout``, in order, each with a plain value or ``null``."""
    gap = r"[ \t\r\n]*+"
    pairs = [f'"{f.name}"{gap}:{gap}(?:{PLAIN_VALUES[f.dataType]}|null)' for f in layout.fields]
    return rf"\A{gap}\{{{gap}" + f"{gap},{gap}".join(pairs) + rf"{gap}\}}{gap}\z"


def exact_json(text: Column, schema: T.StructType) -> Column:
    """Struct of ``strict, is_object, keys, record`` from the exact reader (see :func:`tickframe.functions.json_text.read_texts`)."""
    ship_package(SparkSession.active())
    record = T.StructType([T.StructField(f.name, f.dataType) for f in schema.fields])
    result = T.StructType([T.StructField("strict", T.BooleanType()), T.StructField("is_object", T.BooleanType()),
                           T.StructField("keys", T.ArrayType(T.StringType())), T.StructField("record", record)])

    def read(texts: pa.Array) -> pa.Array:
        return read_texts(texts, schema)

    return F.arrow_udf(read, result)(text)


def with_json(df: DataFrame, text: Column, schema: T.StructType = QUOTE_SCHEMA) -> DataFrame:
    """Add ``strict``, ``is_object``, ``keys`` and ``record`` read from a text column.

    The first step parses ordinary records, the second gives the exact reader the
    texts that are left, and NULL in place of the others. The columns come out of a
    one-row generator: a filter on them stays above it, so that each text is read once.
    """
    keys = [f.metadata.get("key", f.name) for f in schema.fields]
    layout = next(known for known in (QUOTE_SCHEMA, BODY_SCHEMA) if set(keys) <= set(known.names))
    plain, exact = F.col("_plain"), F.col("_exact")
    steps = df.withColumn("_text_", text)
    steps = steps.withColumn("_plain", F.when(F.col("_text_").rlike(ordinary_pattern(layout)), F.from_json("_text_", layout)))
    steps = steps.withColumn("_exact", exact_json(F.when(plain.isNull(), F.col("_text_")), schema))

    def field(f: T.StructField, key: str) -> Column:
        kind = layout[key].dataType
        if f.dataType == T.BooleanType():
            return plain[key].isNotNull() if kind == T.LongType() else F.lit(False)
        return plain[key] if kind == f.dataType else F.lit(None).cast(f.dataType)

    record = F.struct(*[field(f, key).alias(f.name) for f, key in zip(schema.fields, keys)])
    flag = lambda name: F.coalesce(exact[name], plain.isNotNull()).alias(name)
    found = F.struct(flag("strict"), flag("is_object"), F.when(plain.isNotNull(), F.array(*map(F.lit, keys))).otherwise(exact["keys"]).alias("keys"),
                     F.when(plain.isNotNull(), record).otherwise(exact["record"]).alias("record"))
    return steps.select(*df.columns, F.inline(F.array(found)))


def decode_quote(text: Column) -> Column:
    """The eight quote fields of a message text, permissively; all NULL if it is not one JSON object."""
    record = exact_json(text, QUOTE_SCHEMA).getField("record")
    return F.struct(*[record.getField(f).alias(f) for f in QUOTE_FIELDS])


def encode_quote(*fields: Column | str) -> Column:
    """UTF-8 JSON of the eight quote fields as binary, NULLs written as ``null``.

    ``fields`` default to the quote columns of the frame. ``timestamp`` is
    written as an integer; the result decodes back with :func:`decode_quote`.
    """
    cols = fields or tuple(QUOTE_FIELDS)
    record = F.struct(*[F.col(c) if isinstance(c, str) else c for c in cols])
    return F.to_json(record, {"ignoreNullFields": "false"}).cast("binary")


def event_time_from_millis(millis: Column) -> Column:
    """Epoch milliseconds to an instant, keeping the milliseconds exactly; NULL beyond the range of timestamps."""
    return F.timestamp_millis(F.when(millis.between(-LAST_MILLI, LAST_MILLI), millis))
