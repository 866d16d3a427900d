"""Near-duplicate lines by an exact set-similarity join.

A line is the set of its words. Words are ordered by rarity, and two sets of
Jaccard similarity 0.8 must share one of the rarest fifth of either: its
prefix (Chaudhuri, Ganti and Kaushik, 2006; Xiao et al., 2008). Only lines of
about the same length meet on these words; the words' positions and a bitmap of
each set rule most pairs out before the few left are compared word by word.

All links are found, but those of a thousand near copies of a line never
become a million rows. Where many lines share a key, each is first linked to
the likeliest of a few others; the join then looks for links between groups
that are still apart. That gives the groups, and as linked lines are in one
group, all links are counted there, block of lines by block of lines.

All steps are DataFrame operations. Equal sets are one row before any join.
"""

from __future__ import annotations

import math
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chargegrid.llm.groups import small_side
from chargegrid.llm.storage import materialise
from chargegrid.operators.graph import connected_components
from chargegrid.operators.spatial import shuffle_partitions

#: Sets of fewer words have a similarity of 0.8 to equal sets only.
MIN_WORDS = 4
#: Sets of more words have a second bitmap: one of 64 classes tells them apart too seldom.
LONG = 64
#: Word frequencies are counted in this many hashed buckets.
BUCKETS = 1 << 17
#: Keys of a line, and lines of the same key among which the likeliest matches are looked for.
KEYS = 4
LOOK_BACK = 4
FIRST = 4
#: So many of the likeliest matches are compared word by word.
TRIED = 3
#: Keys of more lines than this are crowded: their lines are linked to likely matches before the join.
CROWDED = 200
#: Lines of one key that are put in order together; more are dealt to several groups.
KEY_ROWS = 2_000
#: Words in a block of lines whose links are counted together, about.
BLOCK_WORDS = 8_000

_NO_ID = -(1 << 63)
_SAME = ["digest", "bits", "bits_2", "n"]


def _split(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``line`` (from 0) and ``text_line`` of each line."""
    return docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("line", "text_line"))


def _rarity(docs: DataFrame) -> Column:
    """An array literal with the order of magnitude of each bucket's frequency, 0 to 127."""
    words = docs.select(F.explode(F.split(F.replace(F.lower("text"), F.lit("\n"), F.lit(" ")), " ")).alias("word"))
    # Two buckets a row: so many groups stay in the fast table of an aggregate.
    bucket, half = _bucket(F.xxhash64("word")), BUCKETS // 2
    pairs = words.select(bucket.alias("bucket")).groupBy(F.col("bucket").bitwiseAND(F.lit(half - 1)).alias("low"))
    counts = pairs.agg(F.count(F.lit(1)).alias("both"), F.sum(F.shiftright("bucket", half.bit_length() - 1)).alias("upper"))
    levels = [0] * BUCKETS
    for low, both, upper in counts.collect():  # half of BUCKETS rows at most
        for at, n in ((low, both - upper), (low + half, upper)):
            levels[at] = min(127, int(3 * math.log2(n + 1)))
    return F.split(F.lit(",".join(map(str, levels))), ",").cast("array<tinyint>")


def _bucket(hashed: Column) -> Column:
    return hashed.bitwiseAND(F.lit(BUCKETS - 1)).cast("int")


def _with_words(lines: DataFrame, levels: Column) -> DataFrame:
    """``lines`` with ``words`` in place of ``text_line``: its distinct words as hashes, the rarest first."""

    def ranked(hashed: Column) -> Column:
        # Without nulls the arrays are sorted as plain numbers.
        level = F.coalesce(F.get(levels, _bucket(hashed)), F.lit(0).cast("tinyint"))
        return F.shiftleft(level.cast("long"), 56).bitwiseOR(F.shiftrightunsigned(hashed, 8))

    spaced = F.replace(F.replace(F.lower("text_line"), F.lit("\t"), F.lit(" ")), F.lit("\r"), F.lit(" "))
    # Spark compiles array functions unless they are within a transform: these come last.
    words = F.array_distinct(F.transform(F.transform(F.split(spaced, " "), lambda word: F.xxhash64(word)), ranked))
    words = F.sort_array(F.array_remove(words, ranked(F.xxhash64(F.lit("")))))
    return lines.select(*[name for name in lines.columns if name != "text_line"], words.alias("words"))


def _signatures(docs: DataFrame, levels: Column) -> DataFrame:
    """What the joins need of each line: its set's digest, size, bitmap and prefix.

    The bitmap has a bit for each of 64 word classes that occur an odd number
    of times, or of 128 if the set has more than ``LONG`` words. Two bitmaps
    differ in no more bits than the sets have words that are not in both.
    """

    def parities(one: Callable[[Column], Column]) -> Column:
        """A bit for each of 64 word classes, flipped by ``one(word)`` for each word."""
        return F.aggregate(
            "words",
            F.lit(0).cast("long"),
            lambda bits, word: bits.bitwiseXOR(F.call_function("shiftleft", one(word), word.bitwiseAND(F.lit(63)).cast("int"))),
        )

    size = F.size("words")
    prefix = F.slice("words", F.lit(1), F.floor(size / 5).cast("int") + 1)
    second = parities(lambda word: F.shiftright(word, 6).bitwiseAND(F.lit(1)))
    return _with_words(_split(docs), levels).select(
        "doc_id",
        "line",
        F.xxhash64("words").alias("digest"),
        size.alias("n"),
        parities(lambda word: F.lit(1).cast("long")).alias("bits"),
        F.when(size > LONG, second).otherwise(F.lit(0).cast("long")).alias("bits_2"),
        F.transform(prefix, lambda word: F.hash(word)).alias("prefix"),
    )


def _may_match(n: list[Column], bits: list[Column], bits_2: list[Column]) -> Column:
    """Whether sizes and bitmaps of two sets allow a similarity of 0.8."""
    # Such sets differ in 1/9 of their total size at most.
    return (5 * n[0] >= 4 * n[1]) & (5 * n[1] >= 4 * n[0]) & (9 * _differ(n, bits, bits_2) <= n[0] + n[1])


def _differ(n: list[Column], bits: list[Column], bits_2: list[Column]) -> Column:
    """In how many word classes the parities differ; ``bits`` have both halves of the classes, ``bits_2`` the second."""
    both, second = bits[0].bitwiseXOR(bits[1]), bits_2[0].bitwiseXOR(bits_2[1])
    halves = F.bit_count(both.bitwiseXOR(second)) + F.bit_count(second)
    return F.when((n[0] > LONG) & (n[1] > LONG), halves).otherwise(F.bit_count(both))


def _likeliest(sets: DataFrame) -> DataFrame:
    """Pairs ``a``, ``b`` of each set ``b`` with a crowded key and the few sets of the nearest bitmaps found there.

    Keys are the ``KEYS`` smallest hashes among the rarest words, of which near
    copies have most in common.
    """
    keys = F.slice(F.sort_array("prefix"), 1, KEYS)
    keyed = sets.select("id", "n", "bits", "bits_2", F.explode(keys).alias("key"))
    sizes = sets.select(F.explode(keys).alias("of")).groupBy("of").count().where(F.col("count") > CROWDED)
    groups = small_side(materialise(sizes.select("of", F.ceil(F.col("count") / KEY_ROWS).alias("groups")), "crowded-keys"))
    dealt = keyed.join(groups, F.col("key") == F.col("of")).withColumn("group", F.pmod(F.xxhash64("id"), "groups"))
    order = Window.partitionBy("key", "group").orderBy("id")
    own = F.struct("id", "n", "bits", "bits_2")
    others = {f"lag_{k}": F.lag(own, k).over(order) for k in range(1, LOOK_BACK + 1)}
    # Of many near copies most have a match among the first of their key.
    others |= {f"first_{k}": F.nth_value(own, k).over(order) for k in range(1, FIRST + 1)}
    near = dealt.select("id", "n", "bits", "bits_2", *[other.alias(name) for name, other in others.items()])

    def match(lag: str) -> Column:
        n, bits, bits_2 = ([F.col(name), F.col(f"{lag}.{name}")] for name in ("n", "bits", "bits_2"))
        share = _differ(n, bits, bits_2) / (n[0] + n[1])
        return F.when((F.col(f"{lag}.id") != F.col("id")) & _may_match(n, bits, bits_2), F.struct(share.alias("share"), F.col(f"{lag}.id").alias("a")))

    found = F.array_compact(F.array(*map(match, others)))
    few = near.select(F.col("id").alias("b"), found.alias("found")).where("size(found) > 0")
    best = few.groupBy("b").agg(F.array_sort(F.array_distinct(F.flatten(F.collect_list("found")))).alias("found"))
    return best.select(F.explode(F.slice("found", 1, TRIED)).alias("match"), "b").select("match.a", "b")


def _entries(sets: DataFrame) -> DataFrame:
    """A row for each ``key`` on which a set meets others: a word of its prefix with a size class.

    The largest sets of a class have almost twice as many words as its smallest.
    A set is in the class of its own size, and in the next one if sets similar to
    it may be there. For these its rarest ninth will do, as a similar set that is
    not smaller has one of those words.
    """
    own, last = (F.length(F.bin(size)) for size in ("n", F.floor(F.col("n") * 5 / 4)))
    sized = sets.select("id", "part", "n", "bits", "bits_2", "prefix", own.alias("own"), last.alias("last"))
    words = sized.select("*", F.posexplode("prefix").alias("at", "word"))
    both = (F.col("last") > F.col("own")) & (9 * F.col("at") <= F.col("n"))
    classes = F.when(both, F.array("own", "last")).otherwise(F.array("own"))
    before = F.when(F.col("at") > 0, F.get("prefix", F.col("at") - 1)).alias("before")
    # One number for size and place: these rows are the bulk of what is shuffled.
    size_at = (F.col("n") * F.lit(1 << 31) + F.col("at")).alias("size_at")
    met = words.select("word", "id", "part", "bits", "bits_2", size_at, before, F.explode(classes).alias("class"))
    return met.select(F.hash("word", "class").alias("key"), "id", "part", "bits", "bits_2", "size_at", "before")


def _candidates(sets: DataFrame) -> DataFrame:
    """Pairs of sets that no filter rules out, but for those of the same ``part``; a set without one is by itself."""
    entries = _entries(sets)
    a, b = entries.alias("a"), entries.alias("b")

    ids, parts, bits, bits_2, packed = (
        [F.col(f"{side}.{name}") for side in "ab"] for name in ("id", "part", "bits", "bits_2", "size_at")
    )
    n = [F.shiftright(both, 31) for both in packed]
    at = [both.bitwiseAND(F.lit((1 << 31) - 1)) for both in packed]
    # At similarity 0.8 sets have 4/9 of their total size in common.
    position = 9 * F.least(n[0] - at[0], n[1] - at[1]) >= 4 * (n[0] + n[1])
    # Of several common words in a row, only the first makes a pair.
    first = F.coalesce(F.col("a.before") != F.col("b.before"), F.lit(True))
    # Both sides have the same columns and no filter of their own, so they are shuffled once.
    wanted = (ids[0] < ids[1]) & F.coalesce(parts[0] != parts[1], F.lit(True))
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & wanted & position & _may_match(n, bits, bits_2) & first)
    return pairs.select(ids[0].alias("a"), ids[1].alias("b")).distinct()


def _words_of(pairs: DataFrame, sets: DataFrame, docs: DataFrame, levels: Column) -> DataFrame:
    """``id`` and all ``words`` of the sets in ``pairs``, read again from their first lines."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    ends = materialise(sets.select("id", "doc_id", "line", "digest").join(ids, "id", "left_semi"), "line-ends")
    texts = docs.join(small_side(materialise(ends.select("doc_id").distinct(), "line-docs")), "doc_id", "left_semi")
    wanted = _split(texts).join(small_side(ends.select("doc_id", "line")), ["doc_id", "line"], "left_semi")
    # Rows that share an id may have other texts: the digest tells which one is meant.
    found = _with_words(wanted, levels).withColumn("digest", F.xxhash64("words")).join(small_side(ends), ["doc_id", "line", "digest"])
    return materialise(found.select("id", "words").dropDuplicates(["id"]), "line-words")


def _similar(pairs: DataFrame, words: DataFrame) -> DataFrame:
    """Those ``pairs`` of sets that have a similarity of 0.8 or more, as ``src`` and ``dst``."""
    both = pairs.join(words.select(F.col("id").alias("a"), F.col("words").alias("words_a")), "a")
    both = both.join(words.withColumnRenamed("id", "b"), "b")
    common = F.size(F.array_intersect("words", "words_a"))
    return both.where(9 * common >= 4 * (F.size("words") + F.size("words_a"))).select(F.col("a").alias("src"), F.col("b").alias("dst"))


def _links(members: DataFrame) -> DataFrame:
    """For each set the number of lines in similar sets, ``near``, and the ``earliest`` of these.

    ``members`` have ``id``, ``part``, ``doc_id``, ``line``, ``copies`` and ``words``;
    all sets of a part are compared with each other. A part is cut into
    blocks, and each pair of blocks is one row.
    """
    sizes = members.groupBy("part").agg(F.ceil(F.sum(F.size("words")) / BLOCK_WORDS).alias("blocks"))
    dealt = members.join(sizes, "part").withColumn("block", F.pmod(F.xxhash64("id"), "blocks"))
    rows = F.collect_list(F.struct("id", "doc_id", "line", "copies", "words"))
    blocks = materialise(dealt.groupBy("part", "block", "blocks").agg(rows.alias("sets")), "line-blocks")
    own = blocks.select("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1)).alias("block"), "sets")
    # Few bytes, but much to compare: the pairs of blocks stay apart.
    own = own.repartition(shuffle_partitions(members.sparkSession), "part", "block")
    units = own.join(blocks.select("part", "block", F.col("sets").alias("others")), ["part", "block"])

    def similar(one: Column) -> Column:
        def compared(other: Column) -> Column:
            return F.struct(
                other["doc_id"].alias("doc_id"),
                other["line"].alias("line"),
                F.size(F.array_intersect(one["words"], other["words"])).alias("common"),
                (F.size(one["words"]) + F.size(other["words"])).alias("total"),
                other["copies"].alias("copies"),
            )

        found = F.transform(F.filter("others", lambda other: other["id"] != one["id"]), compared)
        return F.struct(one["id"].alias("id"), F.filter(found, lambda other: 9 * other["common"] >= 4 * other["total"]).alias("found"))

    linked = units.select(F.explode(F.transform("sets", similar)).alias("set")).select("set.id", "set.found")
    near = F.aggregate("found", F.lit(0).cast("long"), lambda n, other: n + other["copies"])
    return linked.select("id", near.alias("near"), F.array_min("found").alias("earliest")).groupBy("id").agg(
        F.sum("near").alias("near"), F.min("earliest").alias("earliest")
    )


def similar_lines(docs: DataFrame) -> DataFrame:
    """All lines of documents ``(doc_id, text)`` with their links to lines of nearly the same words.

    Words are separated by spaces, tabs and line ends, without regard to case.
    Two lines are linked if their sets of words have a Jaccard similarity of
    0.8 or more; lines without words link with nothing. Lines rank by
    ``doc_id``, then by place, null ids first.

    Returns one row per line: ``doc_id``, ``line`` (from 0), ``n_links``, the
    number of other lines linked directly, ``group_doc_id`` and ``group_line``,
    the first line that links reach, itself included, and ``first_doc_id``,
    ``first_line`` and ``similarity`` of the first line linked directly, null
    if there is none before this one. Null texts have no lines. Rows with equal
    ids count as one document, but each row's lines count as links of their
    own. Other columns are ignored.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(_NO_ID)).alias("doc_id"), "text")
    levels = _rarity(docs)
    signed = materialise(_signatures(docs, levels), "line-signatures")
    sets = signed.where("n > 0").groupBy(*_SAME).agg(F.min(F.struct("doc_id", "line", "prefix")).alias("first"), F.count(F.lit(1)).alias("copies"))
    sets = materialise(sets.select(F.monotonically_increasing_id().alias("id"), *_SAME, "copies", "first.*"), "line-sets")
    joined = sets.where(F.col("n") >= MIN_WORDS)

    likely = materialise(_likeliest(joined), "likely-pairs")
    words = _words_of(likely, joined, docs, levels)
    links = materialise(_similar(likely, words), "likely-links")
    parts = materialise(connected_components(links), "line-parts")
    apart = joined.join(small_side(parts.select(F.col("node").alias("id"), F.col("label").alias("part"))), "id", "left")
    pairs = materialise(_candidates(apart), "line-pairs")
    more_words = _words_of(pairs, joined, docs, levels)
    links = links.unionByName(_similar(pairs, more_words))

    parts = materialise(connected_components(links).select(F.col("node").alias("id"), F.col("label").alias("part")), "line-groups")
    members = joined.select("id", "doc_id", "line", "copies").join(small_side(parts), "id")
    members = members.join(words.unionByName(more_words).dropDuplicates(["id"]), "id")
    groups = members.groupBy("part").agg(F.min(F.struct("doc_id", "line")).alias("group"))
    near = materialise(_links(members).join(parts, "id").join(groups, "part").drop("part"), "line-links")

    linked = sets.select("id", *_SAME, "copies", F.struct("doc_id", "line").alias("own")).join(small_side(near), "id", "left")
    linked = small_side(materialise(linked.where("copies > 1 or near > 0").drop("id"), "linked-lines"))
    place, earliest = F.struct("doc_id", "line"), F.struct("earliest.doc_id", "earliest.line")
    first = F.least("own", F.when(F.col("earliest").isNotNull(), earliest))
    found = signed.select("doc_id", "line", *_SAME).join(linked, _SAME, "left").select(
        "doc_id",
        "line",
        F.coalesce(F.col("copies") - 1 + F.coalesce("near", F.lit(0)), F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("group", "own", place).alias("group"),
        F.when(first < place, first).alias("first"),
        F.when(first == F.col("own"), 1.0).otherwise(F.col("earliest.common") / (F.col("earliest.total") - F.col("earliest.common"))).alias("similarity"),
    )

    def known(name: str) -> Column:
        return F.nullif(F.col(name), F.lit(_NO_ID))

    return found.select(
        known("doc_id").alias("doc_id"),
        "line",
        "n_links",
        known("group.doc_id").alias("group_doc_id"),
        F.col("group.line").alias("group_line"),
        known("first.doc_id").alias("first_doc_id"),
        F.col("first.line").alias("first_line"),
        F.when(F.col("first").isNotNull(), F.col("similarity")).alias("similarity"),
    )


def repeated_lines(docs: DataFrame) -> DataFrame:
    """Lines of documents ``(doc_id, text)`` that repeat an earlier line or nearly so.

    These are the :func:`similar_lines` with a link to an earlier line, with the same columns.
    """
    return similar_lines(docs).where("first_line is not null")


def remove_lines(docs: DataFrame, lines: DataFrame) -> DataFrame:
    """``docs`` without the ``lines`` (``doc_id``, ``line``) of their text.

    Documents of which nothing but white space is left go as well; documents
    without any of these lines stay as they are. Columns do not change.
    """
    cuts = lines.groupBy(F.col("doc_id").alias("_id")).agg(F.collect_set("line").alias("_cuts"))
    removed, text = cuts["_cuts"], docs["text"]
    left = F.array_join(F.filter(F.split(text, "\n"), lambda _, at: ~F.array_contains(removed, at)), "\n")
    new = F.when(removed.isNull(), text).otherwise(left)
    joined = docs.join(cuts, docs["doc_id"].eqNullSafe(cuts["_id"]), "left")
    kept = joined.where(removed.isNull() | (F.trim(F.translate(new, "\n\t\r", "   ")) != ""))
    return kept.select(*[new.alias(name) if name == "text" else docs[name] for name in docs.columns])
