"""Strict JSON checks and typed field extraction, built on Spark's VARIANT type.

Why VARIANT rather than ``from_json``: Spark's JSON reader is lenient (single quotes,
NaN, text after the first value are all accepted), and a typed schema cannot tell a
missing key from an explicit null or a JSON number from a number written as text.
``try_parse_json`` is strict about syntax and keeps the JSON type of every value, so a
single parse per payload answers all of the validation questions.

Two details matter:

* ``try_parse_json`` stops after the first complete value, so ``{"a":1} junk`` would
  parse.  The payload is therefore wrapped as ``[payload, "<end mark>"]``: any text after
  the first value breaks the array, and a payload holding several values yields more than
  two elements.  The mark is the payload's own digest, which no payload can hold.
* A key repeated inside an object must be judged by its last value.  Spark rejects such
  objects unless ``spark.sql.variant.allowDuplicateKeys`` is true, in which case the last
  occurrence wins.  :func:`require_last_key_wins` sets it on the session.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from aerofeed import schemas as S

DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"


def require_last_key_wins(spark: SparkSession) -> None:
    """Make JSON objects with a repeated key parse, keeping the key's last value."""
    if spark.conf.get(DUPLICATE_KEYS_CONF, "false").lower() != "true":
        spark.conf.set(DUPLICATE_KEYS_CONF, "true")


def prepare(df: DataFrame) -> DataFrame:
    """Apply the session setting the parsers here rely on; returns ``df`` unchanged."""
    require_last_key_wins(df.sparkSession)
    return df


def parse_wrapped(text: Column, mark: Column) -> Column:
    """Parse ``[text, "<end mark>"]``: the first step of :func:`with_single_json_value`.

    Keep the result in its own column and pass it to :func:`unwrap`, so the text is
    parsed once per row.
    """
    return F.try_parse_json(F.concat(F.lit("["), text, F.lit('\n,"'), mark, F.lit('"]')))


def unwrap(wrapped: Column, mark: Column) -> Column:
    """The payload VARIANT of a :func:`parse_wrapped` result, or NULL unless it held one JSON value."""
    one_value = (
        (F.try_variant_get(wrapped, "$[1]", "string") == mark)
        & F.variant_get(wrapped, "$[2]", "variant").isNull()
    )
    return F.when(one_value, F.variant_get(wrapped, "$[0]", "variant"))


def with_single_json_value(df: DataFrame, text: Column, out: str, guard: Column | None = None) -> DataFrame:
    """Add column ``out``: the VARIANT of ``text`` when it holds exactly one JSON value.

    ``guard`` (optional) must hold for the text to be parsed at all.  Empty text, broken
    syntax, trailing text or several values give NULL.
    """
    mark = F.col("_mark")
    w = parse_wrapped(text, mark)
    if guard is not None:
        w = F.when(guard, w)
    marked = df.withColumn("_mark", F.md5(text.cast("binary"))).withColumn("_wrapped", w)
    return marked.withColumn(out, unwrap(F.col("_wrapped"), mark)).drop("_wrapped", "_mark")


def starts_as_object(text: Column) -> Column:
    """True when the first non-blank character of ``text`` opens a JSON object."""
    return text.rlike(r"^[ \t\r\n]*\{")


def kind_is_null(k: Column) -> Column:
    return k == "VOID"


#: SQL condition on the type name in column ``k``.
_NUMBER_SQL = "({k} IN ('BIGINT', 'DOUBLE', 'FLOAT') OR {k} LIKE 'DECIMAL%')"

#: Patterns of type names: of a number, and of what a kind of field may hold (JSON null is ``VOID``).
_NUMBER = "BIGINT|DOUBLE|FLOAT|DECIMAL[^ ]*"
_TEXT_FIELD, _NUMBER_FIELD, _INTEGER_FIELD = f"(?:VOID|STRING|{_NUMBER})", f"(?:VOID|{_NUMBER})", "(?:VOID|BIGINT)"


def fields_sql(rec: str) -> str:
    """SQL for a struct of the record fields of VARIANT column ``rec``, each as VARIANT (NULL when absent)."""
    return f"try_variant_get({rec}, '$', 'struct<{', '.join(f'{f}: variant' for f in S.RECORD_FIELDS)}>')"


def record_sql(rec: str) -> str:
    """SQL for a struct of the record fields of VARIANT column ``rec`` as their document types."""
    return f"try_variant_get({rec}, '$', '{S.RECORD_SCHEMA.simpleString()}')"


def kinds_sql(fields: str) -> str:
    """SQL for the type names of a :func:`fields_sql` struct as one text, or NULL if a field is absent.

    Text fields come first, then the numbers, then the integers.
    """
    names = (*S.STRING_FIELDS, *S.NUMBER_FIELDS, *S.INTEGER_FIELDS)
    return f"concat({', \' \', '.join(f'schema_of_variant({fields}.{f})' for f in names)})"


def kinds_allowed_sql(kinds: str) -> str:
    """SQL condition: every type name in the text ``kinds`` is acceptable for its record field.

    Numbers for position and motion, an integer token for ``updated``, text or a number
    for the codes; JSON null always passes.
    """
    fields = [_TEXT_FIELD] * len(S.STRING_FIELDS) + [_NUMBER_FIELD] * len(S.NUMBER_FIELDS) + [_INTEGER_FIELD] * len(S.INTEGER_FIELDS)
    return f"({kinds} RLIKE '^{' '.join(fields)}$')"


def number_in_text_sql(kinds: str) -> str:
    """SQL condition: of acceptable type names in the text ``kinds``, one says that a text field holds a number."""
    return f"({kinds} RLIKE '^(?:(?:VOID|STRING) ){{0,{len(S.STRING_FIELDS) - 1}}}(?:{_NUMBER}) ')"


def is_number_sql(value: str) -> str:
    """SQL condition: VARIANT ``value`` holds a number."""
    return f"(schema_of_variant({value}) RLIKE '^(?:{_NUMBER})$')"


def kind_sql(rec: str, name: str) -> str:
    """SQL for the type name of field ``name`` of VARIANT column ``rec`` (NULL when absent)."""
    return f"schema_of_variant(variant_get({rec}, '$.{name}', 'variant'))"


def as_double_sql(value: str) -> str:
    """SQL for VARIANT ``value`` as a double, or NULL if it is none."""
    return f"try_variant_get({value}, '$', 'double')"


def is_object(v: Column) -> Column:
    return F.schema_of_variant(v).startswith("OBJECT")


#: Stands before a number that was turned into text; no feed text starts like this.
_NUMBER_TAG = "\u0001n:"


def with_tagged_numbers(text: Column) -> Column:
    """Valid JSON ``text`` with every number as a tagged string, so that parsing keeps its spelling.

    Spark's parsers turn ``1.50`` into 1.5 and round long numbers.
    """
    # Without escaped backslashes and quotes, a string ends at the next quote.
    plain = F.replace(F.replace(text, F.lit("\\\\"), F.lit("\u0003")), F.lit('\\"'), F.lit("\u0004"))
    marked = F.regexp_replace(plain, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0002")
    quoted = F.replace(F.replace(marked, F.lit("\u0001\u0002"), F.lit("")), F.lit("\u0001"), F.lit('"\\u0001n:'))
    quoted = F.replace(quoted, F.lit("\u0002"), F.lit('"'))
    return F.replace(F.replace(quoted, F.lit("\u0004"), F.lit('\\"')), F.lit("\u0003"), F.lit("\\\\"))


def without_tags(text: Column) -> Column:
    """JSON text with its tagged numbers as numbers again, spelled as they were."""
    return F.regexp_replace(text, r'"\\u0001n:([^"]*+)"', "$1")


def untagged(value: Column) -> Column:
    """The spelling of a number, from the value of a tagged string; other text as it is."""
    return F.replace(value, F.lit(_NUMBER_TAG), F.lit(""))


def untagged_sql(value: str) -> str:
    """SQL for the spelling of the number in a tagged string."""
    return f"substring({value}, {len(_NUMBER_TAG) + 1})"


def number_kind_sql(k: str) -> str:
    """SQL condition: the type name in column ``k`` is that of a number."""
    return _NUMBER_SQL.format(k=k)


def may_lose_digits(text: Column) -> Column:
    """Whether JSON ``text`` holds a number of many digits, or one in a text field of a record."""
    fields = "|".join(S.STRING_FIELDS)
    return text.rlike(rf'[0-9]{{16}}|[0-9.]{{17}}|"(?:{fields})"\s*:\s*-?[0-9]')
