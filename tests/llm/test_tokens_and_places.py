"""Token files, packing and shards: round trips and laws."""

from __future__ import annotations

import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from chargegrid.llm import packing, sharding, token_files, tokens
from tests.llm.samples import ODD_TEXTS, documents, sentence


@pytest.fixture(scope="module")
def texts() -> list:
    rng = random.Random(3)
    plain = [sentence(rng, rng.choice([3, 40, 400]), rng.choice(["en", "fr"])) for _ in range(150)]
    odd = ["don't we'll 12.5 x... (a.b), ß. ΑΣ. ΑΣ ǅ é a\x1cb\xa0c", "漢字。 <|endoftext|> ﬁ K", "A <|ENDOFTEXT|> <|StartOfText|>b<|startoftext|>"]
    return [*ODD_TEXTS, *odd, *plain, " ".join(plain)]


@pytest.fixture(scope="module")
def expected(texts) -> list[bytes]:
    tokenizer = Tokenizer.from_file(tokens.vocabulary_path())
    return [
        np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, tokens.END_ID], dtype="<u4").tobytes()
        for text in texts
    ]


def test_encoder_gives_the_tokenizers_ids(texts, expected):
    made = tokens.TextEncoder(tokens.read_vocabulary(), cache_words=50)
    assert [ids for k in range(0, len(texts), 7) for ids in made.encode(texts[k : k + 7])] == expected


def test_token_store_round_trip(spark, texts, expected, tmp_path):
    path = str(tmp_path / "store")
    rows = token_files.tokenize_documents(documents(spark, texts), path).orderBy("doc_id").collect()
    start = 0
    for k, row in enumerate(rows):
        assert tuple(row) == (k, start, len(expected[k]) // 4, zlib.crc32(expected[k]))
        start += row.n_tokens
    assert len(rows) == len(texts)
    shard = token_files.read_manifest(spark, path).first()
    reader = token_files.ShardReader(path, shard["name"], shard["width"])
    unknown = token_files.key_hashes(pa.array([10_000, 10_001, 10_002]))
    assert reader.find(unknown)[0].tolist() == [-1, -1, -1]


def test_token_store_keeps_repeated_and_null_ids(spark, tmp_path):
    docs = documents(spark, ["a", "b b", "b b", None, "c"], [7, 7, 7, None, None])
    rows = token_files.tokenize_documents(docs, str(tmp_path / "store")).collect()
    assert sorted((row.doc_id is None, row.n_tokens) for row in rows) == [(False, 2), (False, 3), (False, 3), (True, 1), (True, 2)]


def test_key_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 5_000).astype(np.uint64)
    keys = np.unique(keys)
    assert sorted(token_files.KeyIndex.build(keys).slots(keys).tolist()) == list(range(len(keys)))


def check_places(rows, capacity: int) -> int:
    """Every sequence is filled without gaps, up to ``capacity``; the number of sequences."""
    by_sequence = defaultdict(list)
    for row in rows:
        by_sequence[row.sequence_id].append((row.offset, row.length))
    for places in by_sequence.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= capacity
    return len(by_sequence)


def test_packing_places_every_piece(spark, texts, expected):
    capacity = 512
    rows = packing.pack_documents(documents(spark, texts), capacity=capacity).collect()
    sequences = check_places(rows, capacity)
    assert sequences <= -(-sum(map(len, expected)) // 4 // capacity) * 1.05 + 1
    pieces = {(row.doc_id, row.piece): row for row in rows}
    assert len(pieces) == len(rows)
    for k, ids in enumerate(expected):
        for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
            row, own = pieces.pop((k, piece)), ids[at : at + 4 * capacity]
            assert (row.start, row.length, row.ids_crc32) == (at // 4, len(own) // 4, zlib.crc32(own))
    assert not pieces


def test_packing_repeated_rows_and_empty_table(spark):
    docs = documents(spark, ["a b c"] * 40, [1] * 40)
    assert check_places(packing.pack_documents(docs, capacity=8).collect(), 8) == 20
    assert packing.pack_documents(docs.limit(0)).count() == 0


@pytest.mark.parametrize("seed", range(4))
def test_plan_is_close_to_the_least_number_of_sequences(seed):
    rng = np.random.default_rng(seed)
    lengths = np.clip(rng.lognormal(6, 1.2, 20_000).astype(int), 1, 4096)
    runs = packing.plan_sequences(np.bincount(lengths, minlength=4097), 4096)
    placed = np.zeros(4097, dtype=int)
    for run in runs:
        assert run.free + sum(length * each for length, _, each in run.items) == 4096
        for length, _, each in run.items:
            placed[length] += each * run.count
    assert (placed == np.bincount(lengths, minlength=4097)).all()
    assert sum(run.count for run in runs) <= -(-lengths.sum() // 4096) * 1.01


def test_plan_pairs_large_documents():
    histogram = np.zeros(101, dtype=int)
    histogram[[60, 40, 100]] = 50, 50, 3
    # 53 at best; a group that holds both lengths is rounded up to the longer one.
    assert sum(run.count for run in packing.plan_sequences(histogram, 100)) <= 54


def test_shards_grow_only_into_the_new_one(spark):
    docs = documents(spark, ["x"] * 4_000)
    rows, grown = ({row.doc_id: row for row in sharding.shard_documents(docs, n).collect()} for n in (9, 10))
    for doc_id, row in rows.items():
        assert row.grown_shard == grown[doc_id].shard
        assert row.shard == row.grown_shard or row.grown_shard == 9
    moved = sum(row.shard != row.grown_shard for row in rows.values())
    assert 250 < moved < 550
    for shard in range(9):
        slots = sorted(row.slot for row in rows.values() if row.shard == shard)
        assert slots == list(range(len(slots))) and 300 < len(slots) < 600


def test_shards_of_odd_rows(spark):
    docs = documents(spark, [*ODD_TEXTS, "é", "é"], [*range(len(ODD_TEXTS)), None, None])
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == len(ODD_TEXTS) + 2
    assert len({(row.shard, row.slot) for row in rows}) == len(rows)
    assert {(row.size, row.text_crc32) for row in rows if row.doc_id is None} == {(18, zlib.crc32("é".encode()))}
    assert next(row.size for row in rows if row.doc_id == 0) == 16
    assert sharding.shard_documents(docs.limit(0)).count() == 0
