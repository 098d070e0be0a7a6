"""Unnest feed snapshots, encode and decode messages, validate records, build documents.

All of it is column expressions over one input row, so these operators add no shuffle
and run unchanged on batch and streaming frames.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed.functions import json as J

# --------------------------------------------------------------------------- messages


def distinct_messages(df: DataFrame) -> DataFrame:
    """One row per message.

    A replayed landing repeats whole rows: rows equal in (topic, partition, offset) are
    equal in every column.  ``distinct`` over the message columns therefore keeps one
    copy per message, and plans a hash aggregate with a map-side pass, so copies that
    sit in the same input split are dropped before the shuffle (a key-only
    ``dropDuplicates`` would carry the binary payload through a sort aggregate instead).
    """
    cols = [c for c in S.MESSAGE_COLUMNS if c in df.columns]
    return df.select(*cols).distinct()


def decode_messages(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add ``json`` (the payload as text) and ``utf8_ok``.

    A cast keeps invalid bytes rather than failing the job; ``utf8_ok`` says whether the
    bytes were valid UTF-8.
    """
    text = F.col(value_col).cast("string")
    return df.withColumn("json", text).withColumn("utf8_ok", F.is_valid_utf8(text))


def message_doc_id(topic: str = "topic", partition: str = "partition", offset: str = "offset") -> Column:
    """Document id of a message: ``{topic}-{partition}-{offset}``; replays map to the same id."""
    return F.concat_ws("-", F.col(topic), F.col(partition).cast("string"), F.col(offset).cast("string"))


def judge(df: DataFrame, rec: str = "_rec", well_formed: Column | None = None,
          drop_rec: bool = True, with_fields: bool = True, text: Column | None = None) -> DataFrame:
    """Add ``outcome`` and the 20 typed record fields (NULL unless accepted).

    ``rec`` is a VARIANT column holding the parsed payload (NULL when it did not parse);
    ``well_formed`` says the payload was exactly one JSON object.  The checks apply in
    order: malformed, then a missing key, then a wrongly typed non-null value.  With the
    payload's ``text``, a number in a text field keeps its spelling.

    The work is split over projections so the optimizer keeps the parsed value and the type
    names of its fields as computed columns instead of repeating them in every check.  The type
    names are joined and checked as one text: a comparison for each field makes a method so long
    that the JVM runs it without compiling it.
    """
    J.prepare(df)
    r = F.col(rec)
    ok = r.isNotNull() if well_formed is None else (r.isNotNull() & F.coalesce(well_formed, F.lit(False)))
    columns = [f"`{c}`" for c in df.columns]
    staged = df.withColumn("_ok", ok).selectExpr("*", f"{J.fields_sql(rec)} AS _fields")
    staged = staged.selectExpr("*", f"{J.kinds_sql('_fields')} AS _kinds")
    # A number beyond the range of a double has no value that could be stored.
    infinite = " OR ".join(f"abs({J.as_double_sql('_fields.' + f)}) = double('Infinity')" for f in S.NUMBER_FIELDS)
    outcome = (f"CASE WHEN NOT _ok THEN '{S.MALFORMED}' WHEN _kinds IS NULL THEN '{S.MISSING_FIELDS}' "
               f"WHEN NOT {J.kinds_allowed_sql('_kinds')} OR (contains(_kinds, 'DOUBLE') AND ({infinite})) "
               f"THEN '{S.TYPE_MISMATCH}' ELSE '{S.ACCEPTED}' END AS _outcome")
    keep = [f"`{c}`" for c in df.columns if not (drop_rec and c == rec)]
    if not with_fields:
        return staged.selectExpr(*columns, outcome).selectExpr(*keep, "inline(array(named_struct('outcome', _outcome)))")
    staged = staged.selectExpr(*columns, "_fields", "_kinds", outcome)
    record = f"CASE WHEN _outcome = '{S.ACCEPTED}' THEN {J.record_sql(rec)} END AS _record"
    values = {f: f"_record.{f}" for f in S.RECORD_FIELDS}
    if text is None:
        staged = staged.selectExpr(*keep, "_outcome", record)
    else:
        # Only the few records with a number in a text field are parsed again.
        schema = ", ".join(f"{f} string" for f in S.STRING_FIELDS)
        numbers = (F.col("_outcome") == S.ACCEPTED) & F.expr(J.number_in_text_sql("_kinds"))
        staged = staged.withColumn("_spelled", F.when(numbers, F.from_json(J.with_tagged_numbers(text), schema)))
        # The spelled values count only where the text field holds a number.
        spelled = ", ".join(f"'{f}', CASE WHEN {J.is_number_sql('_fields.' + f)} THEN {J.untagged_sql('_spelled.' + f)} END"
                            for f in S.STRING_FIELDS)
        staged = staged.selectExpr(*keep, "_outcome", record,
                                   f"CASE WHEN _spelled IS NOT NULL THEN named_struct({spelled}) END AS _spelled")
        values |= {f: f"coalesce(_spelled.{f}, _record.{f})" for f in S.STRING_FIELDS}
    typed = "".join(f", '{f}', {value}" for f, value in values.items())
    # The verdict comes out of a one-row generator: a later filter on ``outcome`` then
    # stays above it, instead of being pushed down with the parse inlined into it.
    return staged.selectExpr(*keep, f"inline(array(named_struct('outcome', _outcome{typed})))")


def classify_text(df: DataFrame, text: Column, ok_bytes: Column | None = None,
                  with_fields: bool = True) -> DataFrame:
    """Add ``outcome`` and the 20 typed record fields (NULL unless accepted) for JSON ``text``."""
    df = J.prepare(df)
    ok = text.isNotNull() & J.starts_as_object(text)
    if ok_bytes is not None:
        ok = ok & ok_bytes
    return judge(J.with_single_json_value(df, text, "_rec", guard=ok), with_fields=with_fields, text=text)


def classify_messages(df: DataFrame, value_col: str = "value", with_fields: bool = True) -> DataFrame:
    """Judge each message payload: ``outcome`` is accepted, malformed, missing_fields or type_mismatch.

    Malformed: null or empty value, bytes that are not UTF-8, or anything but exactly one
    JSON object.  Missing fields: one of the 20 record keys is absent (names are exact,
    so ``HEX`` is not ``hex``).  Type mismatch: a non-null value of the wrong JSON type
    (numbers for position and motion, an integer for ``updated``, text or a number for
    the codes).  Explicit nulls pass, unknown keys are ignored and a repeated key is
    judged by its last value.  Accepted rows also get the 20 typed fields, unless
    ``with_fields`` is false (reports that need only the verdict).
    """
    text = F.col(value_col).cast("string")
    return classify_text(df, text, F.is_valid_utf8(text), with_fields=with_fields)


def classify_variants(df: DataFrame, element: str = "element", json_col: str | None = None) -> DataFrame:
    """Judge already-parsed JSON values (for example feed array elements) by the message rules.

    With ``json_col`` (the value's JSON text, as :func:`explode_records` provides) the
    object test is a look at its first character instead of a type walk of the value.
    """
    is_obj = F.col(json_col).startswith("{") if json_col else J.is_object(F.col(element))
    return judge(df, element, is_obj, drop_rec=False, text=F.col(json_col) if json_col else None)


def parse_records(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed record fields of message payloads, with ``outcome`` telling whether they are valid."""
    return classify_messages(df, value_col)


def validate_records(df: DataFrame, on_error: str = "quarantine", value_col: str = "value") -> DataFrame:
    """Judged messages; with ``on_error="fail"`` the first rejected message fails the job.

    ``"quarantine"`` (the default) keeps every row with its ``outcome`` so the caller can
    split documents from rejects; ``"drop"`` keeps only accepted rows.
    """
    judged = classify_messages(df, value_col)
    if on_error == "quarantine":
        return judged
    if on_error == "drop":
        return judged.filter(F.col("outcome") == S.ACCEPTED)
    if on_error == "fail":
        check = F.when(F.col("outcome") != S.ACCEPTED,
                       F.raise_error(F.concat(F.lit("rejected message: "), F.col("outcome"))))
        # The check is evaluated as a filter, so the optimizer cannot prune it away.
        return judged.select("*", check.alias("_check")).filter(F.col("_check").isNull()).drop("_check")
    raise ValueError("on_error must be 'quarantine', 'drop' or 'fail'")


def project_documents(df: DataFrame, id_col: Column | str, fields: Iterable[str] = S.RECORD_FIELDS,
                      keep: Sequence[str] = ()) -> DataFrame:
    """Keep the document id, ``keep`` columns and the record fields, in document order."""
    id_c = F.col(id_col) if isinstance(id_col, str) else id_col
    return df.select(id_c.alias("doc_id"), *keep, *fields)


def message_documents(df: DataFrame, keep: Sequence[str] = (), removals: bool = False) -> DataFrame:
    """Documents of the accepted rows of a classified message frame, keyed by message id.

    With ``removals``, each rejected row gives its id marked ``removed``, which takes away a document
    that an earlier run stored for the message.
    """
    accepted = F.col("outcome") == S.ACCEPTED
    if removals:
        df, keep = df.withColumn("removed", F.when(~accepted, True)), (*keep, "removed")
    else:
        df = df.filter(accepted)
    return project_documents(df, message_doc_id(), keep=keep)


def quarantine(df: DataFrame, keep: Sequence[str] = ("topic", "partition", "offset", "timestamp"),
               removals: bool = False) -> DataFrame:
    """Rejected rows of a classified frame with their reason and unchanged payload.

    With ``removals``, each accepted row gives its ``keep`` columns marked ``removed``, which takes
    away what an earlier run stored for the message.
    """
    rejected = F.col("outcome") != S.ACCEPTED
    if removals:
        return df.select(*keep, F.when(rejected, F.col("outcome")).alias("reason"),
                         F.when(rejected, F.col("value")).alias("value"), F.when(~rejected, True).alias("removed"))
    return df.filter(rejected).select(*keep, F.col("outcome").alias("reason"), "value")


# --------------------------------------------------------------------------- snapshots


def parse_envelope(df: DataFrame, body: str = "body") -> DataFrame:
    """Add ``response`` (array of VARIANT, NULL for a bad envelope) and ``status``.

    A usable envelope is exactly one JSON object whose ``response`` key holds an array;
    other top-level keys are ignored.  The verdict comes from the strict parse; the
    elements are then taken with ``from_json`` into ``array<variant>``, which Spark
    builds element by element (much cheaper to explode than a cast of the whole
    document).
    """
    df = J.prepare(df)
    text = F.col(body)
    parsed = J.with_single_json_value(df, text, "_env", guard=J.starts_as_object(text))
    ok = F.try_variant_get(F.col("_env"), "$.response", "array<variant>").isNotNull()
    elements = F.from_json(text, "response array<variant>").getField("response")
    return (
        parsed.withColumn("status", F.when(ok, F.lit("ok")).otherwise(F.lit("bad_envelope")))
        .withColumn("response", F.when(F.col("status") == "ok", elements))
        .drop("_env")
    )


def explode_records(df: DataFrame, body: str = "body") -> DataFrame:
    """One row per element of each snapshot's ``response`` array, with its zero-based ``pos``.

    Every element counts, whatever it holds.  ``element`` is the element as VARIANT and
    ``record_json`` its JSON text; bad envelopes and empty arrays yield no rows.  Numbers of many
    digits, and those in text fields, keep their spelling in ``record_json``.
    """
    env = parse_envelope(df, body)
    cols = [c for c in df.columns if c != body]
    exact = F.from_json(J.with_tagged_numbers(F.col(body)), "response array<string>").getField("response")
    env = env.withColumn("_exact", F.when((F.size("response") > 0) & J.may_lose_digits(F.col(body)), exact))
    # A plain posexplode would have its non-empty test pushed down with the parse inlined into it.
    return (
        env.select(*cols, "_exact", F.posexplode_outer("response").alias("pos", "element")).filter("pos is not null")
        .withColumn("pos", F.col("pos").cast("long"))
        .withColumn("_exact", F.get("_exact", F.col("pos").cast("int")))
        .withColumn("record_json", F.to_json("element"))
        .withColumn("record_json", F.when(F.col("_exact").isNull(), F.col("record_json"))
                    .when(F.col("record_json").rlike(r"^[{\[]"), J.without_tags(F.col("_exact")))
                    .when(F.col("record_json").rlike("^[-0-9]"), J.untagged(F.col("_exact")))
                    .otherwise(F.col("record_json")))  # a text element came without its quotes
        .drop("_exact")
    )


def encode_messages(df: DataFrame, json_col: str | None = "record_json",
                    fields: Sequence[str] = S.RECORD_FIELDS) -> DataFrame:
    """Add ``value``: the record as UTF-8 JSON bytes, ready for a topic.

    With ``json_col`` the text is taken as it is; otherwise the ``fields`` columns are
    written as one object, nulls kept as JSON null so every key stays present.
    """
    if json_col is not None:
        text = F.col(json_col)
    else:
        text = F.to_json(F.struct(*[F.col(f) for f in fields]), {"ignoreNullFields": "false"})
    return df.withColumn("value", text.cast("binary"))


def snapshot_summary(df: DataFrame) -> DataFrame:
    """Per snapshot: envelope ``status`` and the number of records it carried (0 when bad)."""
    env = parse_envelope(df)
    return env.select(
        "snapshot_id", "polled_at", "status",
        F.coalesce(F.size("response").cast("long"), F.lit(0).cast("long")).alias("records"),
    )
