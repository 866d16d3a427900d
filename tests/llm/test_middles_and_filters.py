"""Fill-in-the-middle texts against their definition, and the filter audit against running every order."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import permutations

from chargegrid.llm.fill_in_middle import COLUMNS, fill_in_middle
from chargegrid.llm.filter_audit import audit_filters
from tests.llm.samples import ODD_TEXTS, documents, sentence


def _cut(doc_id, text):
    """What a document becomes, written straight from the definition."""
    text = text or ""
    units = re.findall(r"[^\n]*\n|[^\n]+", text)
    n = len(units)
    key = hashlib.sha256(f"7:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(key[k : k + 8], 16) for k in range(0, 32, 8)]
    if not text or any(mark in text for mark in ("<P>", "<S>", "<M>")):
        return n, "plain", None, None, text
    a, b = sorted((h[0] % (n + 1), h[1] % (n + 1)))
    prefix, middle, suffix = "".join(units[:a]), "".join(units[a:b]), "".join(units[b:])
    if h[3] % 100 < 50:
        return n, "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return n, "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def test_middles_match_their_definition(spark):
    rng = random.Random(1)
    texts = [*ODD_TEXTS, "\n", "\n\n\n", "no end\nof line", "é\n漢字\n🙂\n", "has <P> in it\nand more", "cr\r\nlf\r\n x\n"]
    texts += ["\n".join(sentence(rng, 6) for _ in range(rng.randint(1, 9))) for _ in range(60)]
    texts += ["word " * 400_000 + "\nend", "a\n" * 200_000]
    ids = [*range(len(texts) - 3), None, 5, 5]
    found = fill_in_middle(documents(spark, texts, ids)).collect()
    assert len(found) == len(texts)
    key = lambda row: tuple((value is None, value or 0) for value in row[:1]) + tuple(map(str, row[1:]))
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    expected = []
    for doc_id, text in zip(ids, texts, strict=True):
        *head, output = _cut(doc_id, text)
        expected.append((doc_id, *head, sha(output), sha(text or ""), output))
    assert sorted(map(tuple, found), key=key) == sorted(expected, key=key)
    assert {row.form for row in found} == {"plain", "psm", "spm"}


def test_middles_of_an_empty_table_and_no_share(spark):
    docs = documents(spark, ["a\nb", "c"])
    assert fill_in_middle(docs.limit(0), with_text=False).columns == list(COLUMNS)
    assert fill_in_middle(docs.limit(0)).count() == 0
    assert {row.form for row in fill_in_middle(docs, share=0).collect()} == {"plain"}


def _audit(docs, labels):
    """Run the filters in every order, one document at a time."""

    def fails(doc):
        doc_id, text, _ = doc
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        return {
            "A": len(words) < 200,
            "B": 100 * len(set(words)) < 50 * len(words),
            "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text),
            "D": bool(re.search(r"[#$%&*|]", text)),
            "E": doc_id is not None and any(o is not None and o < doc_id and (t or "") == text for o, t, _ in docs),
        }

    failing = [(doc, fails(doc)) for doc in docs]
    orders = ["".join(order) for order in permutations("ABCDE")]
    out = {}
    for part in {doc[2] or "" for doc in docs}:
        own = [(doc, failed) for doc, failed in failing if (doc[2] or "") == part]
        shapley = dict.fromkeys("ABCDE", 0)
        for order in orders:
            left, gone = own, []
            for step, letter in enumerate(order, 1):
                removed = [item for item in left if item[1][letter]]
                left = [item for item in left if not item[1][letter]]
                marks = [labels.get(doc[0], (0, 0)) for doc, _ in removed]
                shapley[letter] += len(removed)
                out[part, order, step] = [
                    len(left),
                    len(removed),
                    sum(failed[letter] for _, failed in gone),
                    sum(failed[letter] and sum(failed.values()) == 1 for _, failed in own),
                    sum(quality == 1 for quality, _ in marks),
                    sum(toxic == 1 for _, toxic in marks),
                ]
                gone = gone + removed
        for order in orders:
            for step, letter in enumerate(order, 1):
                out[part, order, step].append(shapley[letter])
    return out


def test_filter_audit_matches_running_every_order(spark):
    rng = random.Random(2)
    long = [" ".join(sentence(rng, 9) for _ in range(rng.randint(15, 40))) for _ in range(12)]
    texts = [*ODD_TEXTS, *long, *long[:5], *long[:3], *[text + " # " for text in long[:4]], *[text.upper() for text in long[4:7]]]
    texts += ["same " * 300, "same " * 300, "Word\x0b" * 100_000, long[0], long[0], long[1]]
    ids = list(range(100, 100 + len(texts)))
    rng.shuffle(ids)
    ids[-6:] = [None, None, 7, 3, 3, None]
    langs = [rng.choice(["en", "fr", None, ""]) for _ in texts]
    docs = list(zip(ids, texts, langs, strict=True))
    labels = {doc_id: (rng.choice([0, 1, None]), rng.choice([0, 1, None])) for doc_id in ids[::2]}
    frame = spark.createDataFrame([(*doc, "x", 1) for doc in docs], "doc_id long, text string, lang string, part string, mask int")
    marks = spark.createDataFrame([(k, *v) for k, v in labels.items()], "doc_id long, quality int, toxic int")
    labels.pop(None, None)
    found = audit_filters(frame, marks).collect()
    assert {(row.part, row.filter_order, row.step): list(row[3:]) for row in found} == _audit(docs, labels)
    assert len(found) == 600 * len({lang or "" for lang in langs})
    assert audit_filters(frame.limit(0), marks).count() == 0
    assert {row.good_lost for row in audit_filters(frame, marks.limit(0)).collect()} == {0}
