"""Best-fit packing of documents into training sequences of a fixed length.

The linear grouping scheme of Fernandez de la Vega and Lueker (1981): large
documents are sorted by length, cut into groups of equal cardinality and
rounded up to the longest of their group. For these few sizes the best mix of
sequence configurations is a small linear program. Real documents then take
the places of the rounded ones, and short documents fill the gaps by best fit.

All of that needs only the number of documents of each length. The plan is
made from this histogram, whose size is bounded by the sequence length, and
says which ranks of which length go where; Spark ranks and places the rows.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chargegrid.llm.numbering import number_within
from chargegrid.llm.storage import materialise
from chargegrid.llm.tokens import ID_BYTES, encoder, read_vocabulary
from chargegrid.session import map_in_arrow

SEQUENCE_TOKENS = 4096
#: Documents over this share of a sequence are grouped; the others fill gaps.
LARGE_SHARE = 1 / 8
GROUPS = 48

PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"


@dataclass
class Run:
    """``count`` sequences alike: ``items`` are (length, first rank, number in each sequence)."""

    count: int
    free: int
    items: list[tuple[int, int, int]]

    def split(self, first: int) -> tuple[Run, Run]:
        """The first ``first`` sequences and the others."""
        rest = [(length, rank + each * first, each) for length, rank, each in self.items]
        return Run(first, self.free, self.items), Run(self.count - first, self.free, rest)


def configurations(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, int]]:
    """Mix of configurations that holds ``counts`` items of few ``sizes`` in fewest sequences.

    Solves the linear program by column generation (Gilmore and Gomory, 1961)
    and rounds down, so a few items stay over. Any basis is a valid mix, so a
    program that still improves after many columns just ends there. Returns
    (items of each size, times).
    """
    m = len(sizes)
    basis = np.diag(capacity // sizes).astype(float)
    for _ in range(100 * m):
        prices = np.linalg.solve(basis.T, np.ones(m))
        column = _most_valuable(sizes, prices, capacity)
        if prices @ column <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, counts), np.linalg.solve(basis, column)
        ratios = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratios))] = column
    amounts = np.floor(np.linalg.solve(basis, counts) + 1e-7).astype(int)
    return [(basis[:, k].round().astype(int), int(n)) for k, n in enumerate(amounts) if n > 0]


def _most_valuable(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Configuration of the highest total price: a knapsack with repeated items."""
    value = np.zeros(capacity + 1)
    taken = []
    for size, price in zip(sizes, prices, strict=True):
        for _ in range(capacity // size if price > 0 else 0):
            with_it = value[: capacity + 1 - size] + price
            better = with_it > value[size:] + 1e-12
            if not better.any():
                break
            value = value.copy()
            value[size:][better] = with_it[better]
            taken.append((size, better))
    room = int(np.argmax(value))
    column = np.zeros(len(sizes))
    place = {int(size): k for k, size in enumerate(sizes)}
    for size, better in reversed(taken):
        if room >= size and better[room - size]:
            column[place[int(size)]] += 1
            room -= size
    return column


def plan_sequences(histogram: np.ndarray, capacity: int) -> list[Run]:
    """Place ``histogram[n]`` documents of ``n`` tokens, for all ``n``, into sequences."""
    left = histogram.astype(np.int64).copy()
    used = np.zeros_like(left)
    runs: list[Run] = []
    lengths = np.arange(len(left))[::-1]
    lengths = lengths[(lengths > capacity * LARGE_SHARE) & (lengths < capacity) & (left[::-1] > 0)]
    total = int(left[lengths].sum())
    if total:
        runs = _large(left, used, lengths, total, capacity)
    return _best_fit(left, used, runs, capacity)


def _large(left: np.ndarray, used: np.ndarray, lengths: np.ndarray, total: int, capacity: int) -> list[Run]:
    """Sequences of large documents by configuration; takes them off ``left``."""
    each = -(-total // GROUPS)
    # Pieces of groups: (length, first rank, number), longest first.
    groups: list[list[list[int]]] = [[]]
    room = each
    for length in lengths.tolist():
        rank, n = 0, int(left[length])
        while n:
            if not room:
                groups.append([])
                room = each
            take = min(n, room)
            groups[-1].append([length, rank, take])
            rank, n, room = rank + take, n - take, room - take
    sized: dict[int, list[list[int]]] = defaultdict(list)
    for group in groups:  # groups rounded up to the same size are one
        sized[group[0][0]] += group
    sizes = np.array(list(sized))
    counts = np.array([sum(n for *_, n in group) for group in sized.values()])
    runs = []
    for column, times in configurations(sizes, counts, capacity):
        slots = [int(sizes[k]) for k, n in enumerate(column) for _ in range(n)]
        # Rounding down leaves enough documents for every configuration.
        drawn = [_draw(sized[size], times) for size in slots]
        while times:
            here = min(pieces[0][2] for pieces in drawn)
            items = [(pieces[0][0], pieces[0][1], 1) for pieces in drawn]
            runs.append(Run(here, capacity - sum(length for length, *_ in items), items))
            for pieces in drawn:
                _draw(pieces, here)
            times -= here
    # What no configuration took keeps the highest ranks of its length.
    return _renumber(runs, left, used)


def _draw(pieces: list[list[int]], n: int) -> list[list[int]]:
    """Take ``n`` documents off the front of ``pieces``."""
    out = []
    while n:
        length, rank, count = pieces[0]
        take = min(n, count)
        out.append([length, rank, take])
        n -= take
        if take == count:
            pieces.pop(0)
        else:
            pieces[0] = [length, rank + take, count - take]
    return out


def _renumber(runs: list[Run], left: np.ndarray, used: np.ndarray) -> list[Run]:
    """Give the runs' documents the lowest ranks of their length, without gaps."""
    for run in runs:
        items = []
        for length, _, each in run.items:
            items.append((length, int(used[length]), each))
            used[length] += each * run.count
            left[length] -= each * run.count
        run.items = items
    return runs


def _best_fit(left: np.ndarray, used: np.ndarray, runs: list[Run], capacity: int) -> list[Run]:
    """Place what is left, longest first, where it leaves the least room."""
    by_room: dict[int, list[Run]] = defaultdict(list)
    rooms: list[int] = []
    done: list[Run] = []

    def add(run: Run) -> None:
        if not run.count:
            return
        if not run.free:
            done.append(run)
            return
        if not by_room[run.free]:
            insort(rooms, run.free)
        by_room[run.free].append(run)

    for run in runs:
        add(run)
    for length in np.flatnonzero(left)[::-1].tolist():
        if not length:
            continue
        while n := int(left[length]):
            k = bisect_left(rooms, length)
            if k < len(rooms):
                room = rooms[k]
                run = by_room[room].pop()
                if not by_room[room]:
                    rooms.pop(k)
            else:
                room = capacity
                run = Run(-(-n // (capacity // length)), capacity, [])
            each = min(room // length, n)
            full, rest = run.split(min(run.count, n // each))
            add(rest)
            add(Run(full.count, room - each * length, [*full.items, (length, int(used[length]), each)]))
            used[length] += each * full.count
            left[length] -= each * full.count
    return done + [run for group in by_room.values() for run in group]


def placements(runs: list[Run]) -> np.ndarray:
    """Rows (length, first rank, number in a sequence, first sequence, offset), sorted."""
    rows, sequence = [], 0
    for run in runs:
        offset = 0
        for length, rank, each in run.items:
            rows.append((length, rank, each, sequence, offset))
            offset += length * each
        sequence += run.count
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def encode_pieces(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Token ids of each document, cut into pieces of ``capacity`` where longer.

    Returns ``doc_id``, ``piece`` (from 0), ``start`` (the document's ids
    before it), ``length`` and ``ids_crc32`` of the little-endian 32-bit ids.
    """
    text = read_vocabulary(vocabulary)
    step = capacity * ID_BYTES

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 200):
                part = batch.slice(first, 200)
                rows = []
                for doc_id, ids in zip(part["doc_id"].to_pylist(), encoder(text).encode(part["text"].to_pylist()), strict=True):
                    for piece, at in enumerate(range(0, len(ids), step)):
                        own = ids[at : at + step]
                        rows.append((doc_id, piece, at // ID_BYTES, len(own) // ID_BYTES, zlib.crc32(own)))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), _PIECE_TYPES, strict=True)],
                    ["doc_id", "piece", "start", "length", "ids_crc32"],
                )

    return map_in_arrow(docs.select(F.col("doc_id").cast("long"), "text"), encode, PIECES)


_PIECE_TYPES = (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64())


def pack(pieces: DataFrame, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces of 1 to ``capacity`` tokens (``length``).

    ``pieces`` is read more than once, so it should be a stored table with
    ``doc_id``, ``piece`` and ``ids_crc32``.
    """
    spark = pieces.sparkSession
    histogram = np.zeros(capacity + 1, dtype=np.int64)
    for length, n in pieces.groupBy("length").count().collect():  # one row for each length at most
        histogram[length] = n
    table = spark.sparkContext.broadcast(placements(plan_sequences(histogram, capacity)))
    ranked = number_within(pieces, "length", ["doc_id", "piece", "ids_crc32"], "_rank")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, first, each, sequence, offset = table.value.T
        keys = length << 48 | first
        for batch in batches:
            own, rank = (batch[name].to_numpy() for name in ("length", "_rank"))
            row = np.searchsorted(keys, own << 48 | rank, side="right") - 1
            after = rank - first[row]
            columns = [batch[name] for name in names]
            columns += [pa.array(sequence[row] + after // each[row]), pa.array(offset[row] + after % each[row] * own)]
            yield pa.RecordBatch.from_arrays(columns, [*names, "sequence_id", "offset"])

    names = [name for name in pieces.columns if name not in ("sequence_id", "offset")]
    schema = pieces.select(*names).schema.add("sequence_id", "long").add("offset", "long")
    return map_in_arrow(ranked.select(*names, "_rank"), place, schema)


def pack_documents(docs: DataFrame, vocabulary: str | None = None, capacity: int = SEQUENCE_TOKENS) -> DataFrame:
    """Pack documents ``(doc_id, text)`` into few sequences of ``capacity`` tokens at most.

    Each text's ids get an end id; only documents longer than a sequence are
    cut. Returns the columns of :func:`encode_pieces` with ``sequence_id`` and
    ``offset``, the piece's place there, gapless from 0. A null text is empty
    and packs as its end id. Repeated rows are packed as often as they occur,
    null ids too; other columns are ignored. An empty table gives no rows.
    """
    pieces = materialise(encode_pieces(docs, vocabulary, capacity), "pieces")
    return pack(pieces, capacity)
