"""Memory of Python tasks."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc

from chargegrid.session import giving_back


def resident_mb() -> float:
    return int(Path("/proc/self/statm").read_text().split()[1]) * os.sysconf("SC_PAGE_SIZE") / 1e6


def test_a_finished_task_gives_memory_back():
    def copies(batches):
        for batch in batches:
            held = [pc.add(batch["n"], k) for k in range(3_000)]
            yield batch.slice(0, len(held) % 7)

    batch = pa.record_batch({"n": pa.array(range(10_000), pa.int64())})
    pa.default_memory_pool().release_unused()
    before = resident_mb()
    assert len(list(giving_back(copies)(iter([batch])))) == 1
    assert resident_mb() - before < 60
