"""Record layout of the flight feed and the fixed layouts around it."""

from __future__ import annotations

from pyspark.sql import types as T

#: Default topic the feed publishes to and the stream reads from.
TOPIC = "flight-realtime"

#: Default search index that receives the documents.
INDEX = "flight-realtime-project"

#: The twenty fields of a flight record, in document order.
RECORD_FIELDS = (
    "hex", "reg_number", "flag", "lat", "lng", "alt", "dir", "speed",
    "flight_number", "flight_icao", "flight_iata", "dep_icao", "dep_iata",
    "arr_icao", "arr_iata", "airline_icao", "airline_iata", "aircraft_icao",
    "updated", "status",
)

#: Fields that must hold a JSON number (stored as double).
NUMBER_FIELDS = ("lat", "lng", "alt", "dir", "speed")

#: Field that must hold a JSON integer without fraction or exponent (stored as bigint).
INTEGER_FIELDS = ("updated",)

#: Fields stored as text; a JSON number is accepted and kept as its JSON text.
STRING_FIELDS = tuple(f for f in RECORD_FIELDS if f not in NUMBER_FIELDS + INTEGER_FIELDS)


def field_type(name: str) -> T.DataType:
    if name in NUMBER_FIELDS:
        return T.DoubleType()
    if name in INTEGER_FIELDS:
        return T.LongType()
    return T.StringType()


#: Typed flight document (all fields nullable: an explicit JSON null is kept as null).
RECORD_SCHEMA = T.StructType([T.StructField(f, field_type(f), True) for f in RECORD_FIELDS])

#: Index document: the record plus its id.
DOCUMENT_SCHEMA = T.StructType([T.StructField("doc_id", T.StringType(), True)] + list(RECORD_SCHEMA.fields))

#: Stored index rows also carry the time they were written.
INDEX_SCHEMA = T.StructType(
    [T.StructField("doc_id", T.StringType(), True), T.StructField("indexed_at", T.TimestampType(), True)]
    + list(RECORD_SCHEMA.fields)
)

#: The seven columns of a topic message, as Spark's Kafka source delivers them.
MESSAGE_SCHEMA = T.StructType([
    T.StructField("key", T.BinaryType(), True),
    T.StructField("value", T.BinaryType(), True),
    T.StructField("topic", T.StringType(), True),
    T.StructField("partition", T.IntegerType(), True),
    T.StructField("offset", T.LongType(), True),
    T.StructField("timestamp", T.TimestampType(), True),
    T.StructField("timestampType", T.IntegerType(), True),
])

MESSAGE_COLUMNS = tuple(f.name for f in MESSAGE_SCHEMA.fields)

#: Columns that identify one message.
MESSAGE_KEY = ("topic", "partition", "offset")

#: A rejected message with the reason.
QUARANTINE_SCHEMA = T.StructType([
    *(MESSAGE_SCHEMA[c] for c in (*MESSAGE_KEY, "timestamp")), T.StructField("reason", T.StringType(), True),
    MESSAGE_SCHEMA["value"],
])

#: A landed poll file.
SNAPSHOT_SCHEMA = T.StructType([
    T.StructField("snapshot_id", T.StringType(), True),
    T.StructField("polled_at", T.TimestampType(), True),
    T.StructField("body", T.StringType(), True),
])

#: Message outcomes, in the order the checks apply.
ACCEPTED = "accepted"
MALFORMED = "malformed"
MISSING_FIELDS = "missing_fields"
TYPE_MISMATCH = "type_mismatch"
OUTCOMES = (ACCEPTED, MALFORMED, MISSING_FIELDS, TYPE_MISMATCH)
REJECT_REASONS = (MALFORMED, MISSING_FIELDS, TYPE_MISMATCH)
