"""Writing documents to the search index, or to a table that stands in for it.

Documents are keyed by ``doc_id``, so every write is an upsert: writing the same
document twice leaves one document.  Two targets are supported:

* ``bulk_lines`` builds the action and source lines of an Elasticsearch ``_bulk`` body
  with ``to_json``; :func:`send_bulk` posts them from each partition in bounded requests.
* :func:`~aerofeed.sinks.batches.write_part` writes one micro-batch (or one backfill) as a Parquet folder that
  is overwritten as a whole when the same batch is written again; :func:`read_documents`
  reads such a table back: of each ``doc_id``, what was written last.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T
from pyspark.sql import functions as F

from aerofeed import schemas as S
from aerofeed import session as SS
from aerofeed.operators import positions as P
from aerofeed.sinks.batches import read_newest, stamped, write_part


def bulk_lines(docs: DataFrame, index: str = S.INDEX, keep: Sequence[str] = ()) -> DataFrame:
    """Per document: ``action`` ``{"index": {"_index": ..., "_id": doc_id}}`` and ``source``.

    ``source`` holds exactly the 20 record fields, nulls written as JSON null; no line
    holds a raw line break because ``to_json`` escapes them.  ``keep`` names columns to copy.
    """
    action = F.to_json(F.struct(F.struct(F.lit(index).alias("_index"), F.col("doc_id").alias("_id")).alias("index")))
    source = F.to_json(F.struct(*[F.col(f) for f in S.RECORD_FIELDS]), {"ignoreNullFields": "false"})
    return docs.select("doc_id", *keep, action.alias("action"), source.alias("source"))


def plan_requests(docs: DataFrame, index: str = S.INDEX, max_docs: int = 500, max_bytes: int = 5_000_000) -> DataFrame:
    """How documents with their message positions would be cut into bulk requests.

    The documents of a topic partition are taken in offset order, in blocks of ``max_docs``; within a
    block, a request ends before the document that would lift it above ``max_bytes``.  A larger
    document goes alone.  Returns per request: topic, partition, ``request_no`` (from 0), first and
    last offset, and its numbers of documents and bytes.
    """
    part, million = ["topic", "partition"], F.lit(1_000_000)
    size = F.octet_length("action") + F.octet_length("source") + 2
    sizes = SS.cut_lineage(bulk_lines(docs, index, S.MESSAGE_KEY).select(
        *S.MESSAGE_KEY, size.cast("long").alias("bytes"), F.floor(F.col("offset") / million).alias("_bucket")))
    rows = P.number_within(sizes, part, ["offset"], "_bucket", "_n")
    blocks = rows.groupBy(*part, F.floor((F.col("_n") - 1) / max_docs).alias("_block")).agg(
        F.sort_array(F.collect_list(F.struct("offset", "bytes"))).alias("docs"))

    def add(requests, doc):
        last, new = F.try_element_at(requests, F.lit(-1)), F.struct(
            doc["offset"].alias("first_offset"), doc["offset"].alias("last_offset"), F.lit(1).cast("long").alias("documents"),
            doc["bytes"].alias("bytes"))
        joined = F.struct(last["first_offset"].alias("first_offset"), doc["offset"].alias("last_offset"),
                          (last["documents"] + 1).alias("documents"), (last["bytes"] + doc["bytes"]).alias("bytes"))
        fits = F.coalesce(last["bytes"] + doc["bytes"] <= max_bytes, F.lit(False))
        return F.when(fits, F.concat(F.slice(requests, 1, F.greatest(F.size(requests) - 1, F.lit(0))), F.array(joined))) \
            .otherwise(F.concat(requests, F.array(new)))

    none = F.lit("[]").cast("string")
    none = F.from_json(none, "array<struct<first_offset:bigint,last_offset:bigint,documents:bigint,bytes:bigint>>")
    requests = blocks.select(*part, F.inline(F.aggregate("docs", none, add)))
    requests = requests.withColumn("_bucket", F.floor(F.col("first_offset") / million))
    return P.number_within(requests, part, ["first_offset"], "_bucket", "_n").select(
        *part, (F.col("_n") - 1).alias("request_no"), "first_offset", "last_offset", "documents", "bytes")


def save_bulk_text(lines: DataFrame, path: str) -> None:
    """Save the bulk body as text files: action line then source line, per document."""
    body = lines.select(F.concat_ws("\n", "action", "source").alias("value"))
    body.write.mode("overwrite").text(path)


class BulkError(RuntimeError):
    """A bulk request failed, or its reply listed failed items."""


def _post_bulk(url: str, payload: bytes, timeout: float, headers: dict[str, str]) -> None:
    import urllib.request

    req = urllib.request.Request(url, data=payload, headers=headers, method="POST")
    with urllib.request.urlopen(req, timeout=timeout) as resp:
        reply = json.loads(resp.read().decode("utf-8"))
    if reply.get("errors"):
        failed = [it for it in reply.get("items", []) if next(iter(it.values())).get("error")]
        raise BulkError(f"{len(failed)} bulk items failed, first: {failed[:1]}")


def send_bulk(lines: DataFrame, base_url: str, max_docs: int = 1000, max_bytes: int = 5 << 20,
              timeout: float = 60.0, headers: dict[str, str] | None = None,
              post: Callable[[str, bytes, float, dict[str, str]], None] | None = None) -> None:
    """POST the lines to ``{base_url}/_bulk`` from each partition, in bounded requests.

    A request carries at most ``max_docs`` documents or about ``max_bytes`` bytes.  A reply
    with HTTP 200 but failed items raises :class:`BulkError`, which fails the task; Spark
    retries it, and because every document carries its own ``_id`` a retry overwrites
    rather than duplicates.  ``post(url, body, timeout, headers)`` replaces the HTTP client.
    """
    post = post or _post_bulk
    url = base_url.rstrip("/") + "/_bulk"
    hdrs = {"Content-Type": "application/x-ndjson", **(headers or {})}

    def send_partition(rows: Iterable) -> None:
        buf: list[bytes] = []
        size = 0
        for r in rows:
            chunk = (r["action"] + "\n" + r["source"] + "\n").encode("utf-8")
            buf.append(chunk)
            size += len(chunk)
            if len(buf) >= max_docs or size >= max_bytes:
                post(url, b"".join(buf), timeout, hdrs)
                buf, size = [], 0
        if buf:
            post(url, b"".join(buf), timeout, hdrs)

    lines.select("action", "source").foreachPartition(send_partition)


def batch_part(batch_id: int) -> str:
    """Folder name of micro-batch ``batch_id``; zero-padded so folders sort in batch order."""
    return f"stream-{int(batch_id):012d}"


def read_documents(spark: SparkSession, table_path: str, schema: T.StructType = S.DOCUMENT_SCHEMA,
                   key: str = "doc_id") -> DataFrame:
    """Read a batch-written document table: of each ``key``, the document written last."""
    return read_newest(spark, table_path, schema, [key])


def read_quarantine(spark: SparkSession, table_path: str) -> DataFrame:
    """Read a batch-written quarantine table: each rejected message once."""
    return read_newest(spark, table_path, S.QUARANTINE_SCHEMA, S.MESSAGE_KEY)


def write_index(docs: DataFrame, target: str, batch_id: int | str | None = None, fmt: str = "parquet",
                index: str = S.INDEX, options: dict | None = None) -> None:
    """Write documents keyed by ``doc_id`` to the index.

    * ``fmt="parquet"``: ``target`` is a table folder; the documents replace the folder
      of ``batch_id`` (a micro-batch id or a name such as ``backfill-...``).
    * ``fmt="bulk"``: ``target`` is a folder; the ``_bulk`` body is saved as text.
    * ``fmt="elasticsearch"``: ``target`` is the server URL; the body is posted from each
      partition in bounded requests (``options`` go to :func:`send_bulk`).
    """
    if fmt == "parquet":
        part = batch_part(batch_id) if isinstance(batch_id, int) else str(batch_id or "batch")
        write_part(stamped(docs), target, part)
    elif fmt == "bulk":
        save_bulk_text(bulk_lines(docs, index), target)
    elif fmt == "elasticsearch":
        send_bulk(bulk_lines(docs, index), target, **dict(options or {}))
    else:
        raise ValueError(f"unknown index format {fmt!r}")
