"""One document for each report of an aircraft, however often and in whatever order it arrives."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import Row
from pyspark.sql import types as T
from pyspark.sql.streaming import StatefulProcessor

from aerofeed import schemas as S

#: Documents to write, and ids of documents to take back.
CHANGES = T.StructType([*S.DOCUMENT_SCHEMA.fields, T.StructField("removed", T.BooleanType())])

_NOTHING = dict.fromkeys(S.DOCUMENT_SCHEMA.names)


class FirstReports(StatefulProcessor):
    """Per hour and group of aircraft, keeps which message stands for each aircraft's report time.

    The message with the smallest partition and offset does.  If it arrives after another one, the
    other's document is taken back.
    """

    def init(self, handle) -> None:
        self.seen = handle.getValueState("seen", "hex array<string>, updated array<bigint>, doc_id array<string>")

    def handleInputRows(self, key, rows: Iterator[Row], timerValues) -> Iterator[Row]:
        best: dict[tuple[str, int], tuple[tuple[int, int], Row]] = {}
        for row in rows:
            report, place = (row["hex_n"], row["updated"]), _place(row["doc_id"])
            if report not in best or place < best[report][0]:
                best[report] = place, row
        codes, times, ids = self.seen.get() or ((), (), ())
        seen = dict(zip(zip(codes, times), ids))
        for report, (place, row) in best.items():
            old = seen.get(report)
            if old is not None and _place(old) <= place:
                continue
            if old is not None:
                yield Row(**_NOTHING | {"doc_id": old, "removed": True})
            yield Row(**{name: row[name] for name in S.DOCUMENT_SCHEMA.names}, removed=False)
            seen[report] = row["doc_id"]
        self.seen.update(([code for code, _ in seen], [time for _, time in seen], list(seen.values())))

    def close(self) -> None:
        pass


def _place(doc_id: str) -> tuple[int, int]:
    """Partition and offset of the message that a document came from."""
    _, partition, offset = doc_id.rsplit("-", 2)
    return int(partition), int(offset)
