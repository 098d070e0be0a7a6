"""WARC archives: write crawled pages, and make gzip archives seekable.

Some archives are one gzip stream from start to end, so that reading a record means inflating
all before it.  ``normalise_archives`` inflates each such file once, writes every record as a
gzip member of its own, and puts an index of the members' offsets beside the file.
"""

from __future__ import annotations

import base64
import hashlib
import json
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerofeed.llm.columns import slices
from aerofeed.llm.files import new_file, open_file

_CHUNK = 1 << 20
_FILES = "file string, n_records bigint"
_RECORD = pa.schema([("page_id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()),
                     ("refers_to", pa.int64()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                     ("payload", pa.binary())])


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def mark_revisits(pages: DataFrame, id_col: str = "page_id", html_col: str = "html", least_bytes: int = 0) -> DataFrame:
    """``page_id``, ``url``, ``payload`` and ``refers_to`` of each page.

    Pages with equal payloads of at least ``least_bytes`` refer to the one with the largest id,
    which refers to none; so do all others.  Null ids are smaller than any other, and a null page
    is empty.
    """
    pages = pages.select(F.col(id_col).cast("long").alias("page_id"), F.col("url").cast("string").alias("url"),
                         F.coalesce(F.col(html_col), F.lit("")).cast("binary").alias("payload"))
    key = [F.sha2("payload", 256).alias("sha"), F.octet_length("payload").alias("size")]
    last = pages.select("page_id", *key).groupBy("sha", "size").agg(F.max("page_id").alias("last"), F.count("*").alias("n"))
    last = last.filter((F.col("n") > 1) & (F.col("size") >= least_bytes)).select("sha", "last")
    # Only ids are joined by content, which may be the same for many pages; pages are joined by id.
    refers = (pages.select("page_id", key[0]).join(last, "sha").filter("page_id is null or page_id <> last")
              .groupBy("page_id", "sha").agg(F.first("last").alias("refers_to")))
    pages = pages.withColumn("sha", key[0])
    same = pages["page_id"].eqNullSafe(refers["page_id"]) & (pages["sha"] == refers["sha"])
    return pages.join(refers, same, "left").select(pages["page_id"], "url", "payload", "refers_to")


def _head(fields: list[tuple[str, str | None]]) -> bytes:
    lines = ["WARC/1.1", *(f"{k}: {' '.join(v.split())}" for k, v in fields if v is not None)]
    return ("\r\n".join(lines) + "\r\n\r\n").encode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> Iterator[bytes]:
    """A page as a WARC record: a response, or a revisit that leaves its payload out."""
    name = lambda key: f"<urn:page:{'' if key is None else key}>"
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    fields = [("WARC-Type", "response" if refers_to is None else "revisit"), ("WARC-Record-ID", name(page_id)),
              ("WARC-Date", "1970-01-01T00:00:00Z"), ("WARC-Target-URI", url),
              ("WARC-Payload-Digest", f"sha1:{digest(payload)}")]
    if refers_to is not None:
        fields += [("WARC-Profile", "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"),
                   ("WARC-Refers-To", name(refers_to))]
        payload = b""
    fields += [("Content-Type", "application/http; msgtype=response"), ("Content-Length", str(len(http) + len(payload)))]
    yield _head(fields) + http
    yield payload
    yield b"\r\n\r\n"


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write pages (as from ``mark_revisits``) to archives of one gzip stream each; returns the files.

    The files are written when the result is computed.  Their names follow the partitions.
    """
    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file, n = f"{folder}/crawl-{TaskContext.get().partitionId():06d}.warc.gz", 0
        with new_file(file) as out:
            pack = zlib.compressobj(1, zlib.DEFLATED, 31)
            for batch in batches:
                for part in slices(batch, "payload"):
                    for row in part.to_pylist():
                        n += 1
                        for piece in record(**row):
                            out.write(pack.compress(piece))
            out.write(pack.flush())
        yield pa.RecordBatch.from_pydict({"file": [file], "n_records": [n]})

    return pages.select("page_id", "url", "payload", "refers_to").mapInArrow(write, _FILES)


class _Stream:
    """The inflated bytes of a gzip file of any number of members, read once from the start."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._held, self._state, self._rest = file, bytearray(), zlib.decompressobj(31), b""

    def _more(self) -> bool:
        if self._state.eof:  # the next member, if any
            self._rest, self._state = self._state.unused_data, zlib.decompressobj(31)
        data = self._state.unconsumed_tail or self._rest or self._file.read(_CHUNK)
        self._rest = b""
        if data:
            self._held += self._state.decompress(data, _CHUNK)
        return bool(data)

    def until(self, mark: bytes) -> bytes | None:
        """Everything up to and with ``mark``; None at the end."""
        seen = 0
        while (at := self._held.find(mark, seen)) < 0:
            seen = max(0, len(self._held) - len(mark))
            if not self._more():
                if self._held.strip():
                    raise ValueError("the archive ends inside a record")
                return None
        return self._cut(at + len(mark))

    def pieces(self, size: int) -> Iterator[bytes]:
        while size:
            if not self._held and not self._more():
                raise ValueError("the archive ends inside a record")
            piece = self._cut(min(size, len(self._held)))
            size -= len(piece)
            if piece:
                yield piece

    def _cut(self, size: int) -> bytes:
        piece = bytes(self._held[:size])
        del self._held[:size]
        return piece


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode().split("\r\n")
    return {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:]) if k}


def normalise_archives(files: DataFrame, folder: str) -> DataFrame:
    """Rewrite each archive (column ``file``) record by record into ``folder``; returns the new files.

    The index ``<name>.idx`` has one line of JSON per record: offset and length of its gzip
    member, WARC type and record id.  Records of any size pass in pieces.  Archives that already
    have a member for each record are accepted too.  A damaged archive raises an error.
    """
    def rewrite(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("file").to_pylist():
                target, n = f"{folder}/{source.rsplit('/', 1)[-1]}", 0
                with open_file(source) as file, new_file(target) as out, new_file(f"{target}.idx") as index:
                    stream = _Stream(file)
                    while (head := stream.until(b"\r\n\r\n")) is not None:
                        fields, offset = _fields(head.lstrip(b"\r\n")), out.tell()
                        pack = zlib.compressobj(6, zlib.DEFLATED, 31)
                        out.write(pack.compress(head.lstrip(b"\r\n")))
                        for piece in stream.pieces(int(fields["content-length"]) + 4):
                            out.write(pack.compress(piece))
                        out.write(pack.flush())
                        line = {"offset": offset, "length": out.tell() - offset, "type": fields["warc-type"],
                                "id": fields["warc-record-id"]}
                        index.write(json.dumps(line).encode() + b"\n")
                        n += 1
                yield pa.RecordBatch.from_pydict({"file": [target], "n_records": [n]})

    return files.select("file").mapInArrow(rewrite, _FILES)


def read_archives(files: DataFrame) -> DataFrame:
    """The pages in normalised archives (column ``file``), each record found through the index.

    ``payload_bytes`` and ``payload_digest`` describe the full payload, also of a revisit, whose
    ``payload`` is null.  A response whose payload does not fit its digest raises an error.
    """
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for source in batch.column("file").to_pylist():
                rows, size = [], 0
                with open_file(source) as file, open_file(f"{source}.idx") as index:
                    for line in index.read().splitlines():
                        place = json.loads(line)
                        rows.append(_page(zlib.decompress(file.read_at(place["length"], place["offset"]), 31)))
                        size += len(rows[-1]["payload"] or b"") + 200
                        if size > 8 << 20:
                            yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)
                            rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema=_RECORD)

    return files.select("file").mapInArrow(read, "page_id bigint, url string, record_type string, refers_to bigint, "
                                                 "payload_digest string, payload_bytes bigint, payload binary")


def _page(data: bytes) -> dict:
    head, _, block = data.partition(b"\r\n\r\n")
    fields = _fields(head)
    http, _, payload = block[:int(fields["content-length"])].partition(b"\r\n\r\n")
    key = lambda name: int(k) if (k := fields.get(name, "").removeprefix("<urn:page:").rstrip(">")) else None
    own, response = fields["warc-payload-digest"].removeprefix("sha1:"), fields["warc-type"] == "response"
    if response and digest(payload) != own:
        raise ValueError(f"damaged payload: {fields['warc-record-id']}")
    return {"page_id": key("warc-record-id"), "url": fields.get("warc-target-uri"), "record_type": fields["warc-type"],
            "refers_to": key("warc-refers-to"), "payload_digest": own, "payload": payload if response else None,
            "payload_bytes": int(_fields(http)["content-length"])}
