"""Fill-in-the-middle training texts by a piece table.

A piece table describes a text without copying it: it is a list of pieces, and
a piece is a range of an immutable buffer. A document is one piece of its own
buffer. Cutting splits pieces, arranging puts them in another order with
sentinels in between, and restoring goes the other way. Only reading the
result touches characters, piece by piece.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.session import ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
#: What each form puts before which part, in order.
FORMS = {
    "psm": [(PREFIX, "prefix"), (SUFFIX, "suffix"), (MIDDLE, "middle")],
    "spm": [(SUFFIX, "suffix"), (PREFIX, "prefix"), (MIDDLE, "middle")],
}
_PARTS = ("prefix", "middle", "suffix")


@dataclass(frozen=True)
class Piece:
    """Bytes ``start`` to ``end`` of a buffer."""

    buffer: bytes
    start: int
    end: int

    @classmethod
    def whole(cls, buffer: bytes) -> Piece:
        return cls(buffer, 0, len(buffer))

    def split(self, *places: int) -> list[Piece]:
        """The pieces between the ``places``, which are offsets in the buffer in ascending order."""
        edges = [self.start, *places, self.end]
        return [Piece(self.buffer, a, b) for a, b in zip(edges, edges[1:], strict=False)]

    def view(self) -> memoryview:
        return memoryview(self.buffer)[self.start : self.end]


def arrange(parts: dict[str, Piece], form: str) -> list[Piece]:
    """The parts of a text in the order of ``form``, a sentinel before each."""
    return [piece for sentinel, name in FORMS[form] for piece in (Piece.whole(sentinel), parts[name])]


def restore(output: bytes, form: str) -> list[Piece]:
    """Pieces of ``output`` that make the original text: the inverse of :func:`arrange`."""
    whole = Piece.whole(output)
    if form not in FORMS:
        return [whole]
    found, at = {}, 0
    starts = []
    for sentinel, _ in FORMS[form]:
        at = output.index(sentinel, at)
        starts.append(at)
        at += len(sentinel)
    for (sentinel, name), start, end in zip(FORMS[form], starts, [*starts[1:], len(output)], strict=True):
        found[name] = Piece(output, start + len(sentinel), end)
    return [found[name] for name in _PARTS]


def read(pieces: list[Piece]) -> bytes:
    return b"".join(piece.view() for piece in pieces)


def digest(pieces: list[Piece]) -> str:
    """SHA-256 of what the pieces describe, without putting it together."""
    made = hashlib.sha256()
    for piece in pieces:
        made.update(piece.view())
    return made.hexdigest()


def _line_ends(text: bytes) -> list[int]:
    """Where each line of ``text`` ends, from 0 lines on; a last line may lack its line feed."""
    ends, at = [0], text.find(b"\n") + 1
    while at:
        ends.append(at)
        at = text.find(b"\n", at) + 1
    if ends[-1] < len(text):
        ends.append(len(text))
    return ends


def _characters(piece: Piece) -> int:
    return len(str(piece.view(), "utf-8"))


def transform(doc_id: int | None, text: bytes, seed: int, share: int, suffix_first: int) -> tuple:
    """``(n, form, prefix_chars, middle_chars, pieces)`` of one document."""
    ends = _line_ends(text)
    n = len(ends) - 1
    key = hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).digest()
    draws = [int.from_bytes(key[at : at + 4], "big") for at in range(0, 16, 4)]
    if not text or draws[2] % 100 >= share or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, [Piece.whole(text)]
    first, last = sorted(draw % (n + 1) for draw in draws[:2])
    parts = dict(zip(_PARTS, Piece.whole(text).split(ends[first], ends[last]), strict=True))
    form = "spm" if draws[3] % 100 < suffix_first else "psm"
    return n, form, _characters(parts["prefix"]), _characters(parts["middle"]), arrange(parts, form)


COLUMNS = {
    "doc_id": "long",
    "n": "long",
    "form": "string",
    "prefix_chars": "long",
    "middle_chars": "long",
    "output_sha256": "string",
    "restored_sha256": "string",
}


def fill_in_middle(
    docs: DataFrame, seed: int = 7, share: int = 100, suffix_first: int = 50, with_text: bool = True
) -> DataFrame:
    """Rearrange documents ``(doc_id, text)`` so that a model learns to fill in their middle.

    A text is cut between lines at two places drawn from a hash of ``seed`` and
    ``doc_id``, so a run can be repeated. ``share`` per cent of the documents
    are rearranged, and of these ``suffix_first`` per cent put the suffix first
    (``spm``), the others the prefix (``psm``). Documents that are not drawn,
    are empty or hold a sentinel themselves stay as they are (``plain``).

    Returns for each row ``doc_id``, ``n`` (lines), ``form``, ``prefix_chars``
    and ``middle_chars`` (code points; null if plain), ``output_sha256``,
    ``restored_sha256`` (of the text rebuilt from the output, which must be the
    original's) and with ``with_text`` the ``output`` itself. A null text is
    empty; rows without an id are cut as if it were an empty string; repeated
    rows give repeated results, and an empty table gives none. Texts of any
    length are taken whole. Other columns are ignored.
    """
    columns = COLUMNS | ({"output": "string"} if with_text else {})
    schema = ", ".join(f"{name} {kind}" for name, kind in columns.items())

    def apply(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            texts = batch["text"].cast(pa.large_binary())
            for doc_id, text in zip(batch["doc_id"].to_pylist(), texts, strict=True):
                n, form, prefix, middle, pieces = transform(doc_id, text.as_py() or b"", seed, share, suffix_first)
                output = read(pieces)
                row = (doc_id, n, form, prefix, middle, digest(pieces), digest(restore(output, form)))
                rows.append((*row, output.decode()) if with_text else row)
            made = zip(*rows, strict=True) if rows else [[] for _ in columns]
            kinds = [pa.int64() if kind == "long" else pa.string() for kind in columns.values()]
            yield pa.RecordBatch.from_arrays([pa.array(list(c), k) for c, k in zip(made, kinds, strict=True)], list(columns))

    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(apply, schema)
