"""Collocations of a corpus from vertically partitioned, depth-truncated suffix trees.

Every word starts a suffix of at most ``max_words`` words that stays inside its
piece of text.  The tree over all suffixes is far too large for one machine, so
it is cut vertically, as ERA does for genome indexes (Mansour et al., "ERA:
Efficient Serial and Parallel Suffix Tree Construction for Very Long Strings",
2011): suffixes are dealt by their first word, prefixes with more suffixes than
a task's memory budget are extended by further words, and light prefixes share
a group.  Each group then builds its own subtree, level by level, and reads the
count of every phrase from the totals of the leaves below it.

Two passes before that count words and pairs of words.  A suffix ends where a
rarer word or pair than asked for begins, since no phrase across it can be
frequent.  Equal suffixes of one batch of texts travel as one row with a count,
so a line that is repeated all over the corpus is no hot spot.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.operators.components import splittable
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Most suffixes in a group, so that a task can hold its subtree.
MEMORY_BUDGET = 2_000_000
#: Bytes of text whose suffixes are combined before they travel.
STEP_BYTES = (2 << 20) - 2

#: Bits of the filters that hold the frequent words and pairs; if there are very many, more rare ones pass as well.
FILTER_BITS = 1 << 26

#: Bits of a prefix's key: enough to keep nearly all prefixes apart, and cheap to shuffle.
KEY_BITS = 40

#: What a byte does: 0 belongs to a word, 1 separates words, 2 also ends a piece.
_ROLE = np.zeros(256, np.uint8)
_ROLE[list(b" \t")] = 1
_ROLE[list(b".,;:!?\n\v\f\r")] = 2
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


class _Suffixes:
    """Words of some texts as ids, and the suffix of each word, cut where a word or pair is not in ``frequent``."""

    def __init__(self, texts: tx.Texts, langs: np.ndarray, depth: int, frequent: list[np.ndarray]):
        data = _LOWER[texts.data]
        role = _ROLE[data]
        inside = np.append(role == 0, False)
        first = inside.copy()
        first[1:] &= ~inside[:-1]
        heads = texts.offsets[:-1]
        first[heads] = inside[heads]
        last = inside.copy()
        last[:-1] &= ~inside[1:] | first[1:]
        start, end = np.flatnonzero(first), np.flatnonzero(last) + 1
        row = np.searchsorted(texts.offsets, start, "right") - 1
        piece = np.cumsum(role == 2, dtype=np.int64)[start] + row if len(start) else start
        self.lang = langs[row]
        self.keys, at, self.word = np.unique(tx.span_keys(data, start, end), return_index=True, return_inverse=True)
        self.spans = data, start[at], end[at]
        on = np.append((np.diff(piece) == 0) & (np.diff(row) == 0), False)[: len(start)]
        #: Length of each word's suffix, 0 if the word is rare.
        self.length = np.where(on, 2, 1)
        every, one = np.arange(len(start)), np.ones(len(start), bool)
        if frequent:
            one = _holds(frequent[0], self.prefix(every, 1))
            on[:-1] &= one[:-1] & one[1:]
        if len(frequent) > 1:
            on &= _holds(frequent[1], self.prefix(every, 2))
        self.length = one.astype(np.int64)
        for _ in range(depth - 1):
            self.length[:-1] = one[:-1] * (1 + on[:-1] * self.length[1:])

    def words(self) -> pa.Array:
        """The distinct words in the order of their ids."""
        data, start, end = self.spans
        size = end - start
        offsets = np.concatenate([[0], np.cumsum(size)])
        packed = data[np.arange(offsets[-1]) + np.repeat(start - offsets[:-1], size)]
        return pa.LargeStringArray.from_buffers(len(size), pa.py_buffer(offsets), pa.py_buffer(packed))

    def prefix(self, at: np.ndarray, size: int) -> np.ndarray:
        """Keys of the first ``size`` words of the suffixes ``at`` (of as many as there are), with their language.

        Keys have ``KEY_BITS``.  Prefixes that share one by chance are counted together, so a rare one may
        pass for frequent; the trees tell them apart.
        """
        key = self.lang[at].astype(np.uint64)
        for k in range(size):
            some = self.length[at] > k
            word = self.keys[self.word[np.minimum(at + k, len(self.word) - 1)]]
            key = tx.mix(key * np.uint64(0x100000001B3) + np.where(some, word, np.uint64(k)))
        return key >> np.uint64(64 - KEY_BITS)


def _holds(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether a filter may hold each key; never false for one that was put in."""
    at = keys & np.uint64(8 * len(bits) - 1)
    return (bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1 == 1


def _filter(counted: DataFrame) -> np.ndarray:
    """The bits of all keys in ``counted``; its size is fixed."""
    place = F.pmod("key", F.lit(FILTER_BITS)) + 1
    parts = counted.groupBy(F.bitmap_bucket_number(place).alias("bucket")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits"))
    bits = np.zeros(FILTER_BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        bits[(row["bucket"] - 1) * 4096 : row["bucket"] * 4096] = np.frombuffer(row["bits"], np.uint8)
    return bits


def _batches(batches: Iterator[pa.RecordBatch], depth: int, frequent: list[np.ndarray]) -> Iterator[tuple[_Suffixes, dict[int, str]]]:
    """Suffixes of a few texts at a time, and the name behind each language key."""
    for batch in batches:
        coded, row = batch["lang"].dictionary_encode(), 0
        for names in tx.steps(coded.dictionary, max_rows=1 << 30, max_bytes=1 << 40):
            keys = tx.span_keys(names.data, names.offsets[:-1], names.offsets[1:])
            langs, named = keys[coded.indices.to_numpy()], dict(zip(keys.tolist(), coded.dictionary.to_pylist()))
        for texts in tx.steps(batch["text"], max_rows=1 << 20, max_bytes=STEP_BYTES):
            found = _Suffixes(texts, langs[row : row + len(texts)], depth, frequent)
            row += len(texts)
            if len(found.word):
                yield found, named


def _prefix_counts(docs: DataFrame, size: int, frequent: list[np.ndarray], below: np.ndarray | None = None) -> DataFrame:
    """``(lang, key, n)``: occurrences of each prefix of ``size`` words, or only of those that extend a prefix in ``below``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, names in _batches(batches, size, frequent):
            at = np.flatnonzero(found.length >= size)
            if below is not None:
                at = at[np.isin(found.prefix(at, size - 1), below)]
            keys, first, n = np.unique(found.prefix(at, size), return_index=True, return_counts=True)
            langs = [names[x] for x in found.lang[at[first]].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array(langs, pa.string()), pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "key", "n"])

    return docs.mapInArrow(count, "lang string, key long, n long").groupBy("lang", "key").agg(F.sum("n").alias("n"))


def _lists(values: pa.Array, ends: np.ndarray) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), values)


def _packed(values: Iterable[bytes]) -> pa.Array:
    return pa.array([pa.compress(value, codec="zstd", asbytes=True) for value in values], pa.binary())


def _unpacked(column: pa.ChunkedArray, sizes: Iterable[int]) -> list[bytes]:
    return [pa.decompress(value.as_buffer(), size, codec="zstd", asbytes=True) for value, size in zip(column, sizes, strict=True)]


def _deal(docs: DataFrame, frequent: list[np.ndarray], heavy: list[np.ndarray], groups: int, depth: int) -> DataFrame:
    """Distinct suffixes of each batch of texts with their counts, a row for each language and group of prefixes.

    ``suffix`` holds ``depth`` numbers for each suffix, first words first:
    places in ``words`` from 1, then zeros.  ``words`` has a word on each line
    and ``size`` bytes.  Both are compressed, since they are most of what is
    shuffled.  ``level`` is the length of the prefix a suffix was dealt by.
    """

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for found, names in _batches(batches, depth, frequent):
            count, width = len(found.word), len(found.keys) + 1
            padded = np.append(found.word + 1, np.zeros(depth, np.int64))
            ids = np.stack([np.where(found.length > k, padded[k : k + count], 0) for k in range(depth)])
            # Two ids fit one integer: equal suffixes are neighbours once sorted by pairs of words.
            pairs = [ids[k] * width + (ids[k + 1] if k + 1 < depth else 0) for k in range(0, depth, 2)]
            lang, code = np.unique(found.lang, return_inverse=True)
            order = np.lexsort([*pairs[::-1], code])
            new = np.ones(count, bool)
            new[1:] = np.any([np.diff(x[order]) != 0 for x in (*pairs, code)], axis=0)
            heads = np.flatnonzero(new)
            at, n = order[heads], np.diff(np.append(heads, count))
            at, n = at[found.length[at] > 0], n[found.length[at] > 0]
            prefix, level = found.prefix(at, 1), np.ones(len(at), np.int32)
            for size, keys in enumerate(heavy, 1):
                more = np.flatnonzero(level == size)
                more = more[np.isin(prefix[more], keys)]
                prefix[more], level[more] = found.prefix(at[more], size + 1), size + 1
            part = code[at] * groups + (prefix % np.uint64(groups)).astype(np.int64)
            own = np.argsort(part, kind="stable")
            parts, first, row = np.unique(part[own], return_index=True, return_inverse=True)
            ends = np.append(first[1:], len(own))
            # Each row carries just the words that its suffixes use.
            suffix = ids[:, at[own]].T
            used, place = np.unique((row[:, None] * width + suffix)[suffix > 0], return_inverse=True)
            starts = np.searchsorted(used, np.arange(len(parts) + 1) * width)
            suffix[suffix > 0] = place + 1 - np.repeat(starts[row], (suffix > 0).sum(axis=1))
            lines = pc.binary_join(_lists(found.words().take(pa.array(used % width - 1)).cast(pa.string()), starts[1:]), "\n")
            yield pa.RecordBatch.from_pydict({
                "lang": pa.array([names[x] for x in lang[parts // groups].tolist()], pa.string()),
                "part": parts % groups,
                "suffix": _packed(suffix[a:b].T.astype("<i4").tobytes() for a, b in zip(first.tolist(), ends.tolist())),
                "n": _lists(pa.array(n[own], pa.int32()), ends),
                "level": _lists(pa.array(level[own]), ends),
                "words": _packed(line.as_buffer() for line in lines),
                "size": pc.binary_length(lines),
            })

    return docs.mapInArrow(deal, "lang string, part long, suffix binary, n array<int>, level array<int>, words binary, size int")


def _subtree(depth: int, least: int) -> Callable[[pa.Table], pa.Table]:
    """Build the tree of one group and return the counts of its phrases: ``(lang, phrase, words, n)``."""

    def build(table: pa.Table) -> pa.Table:
        flat = {c: pa.concat_arrays([x.flatten() for x in table[c].chunks]) for c in ("n", "level")}
        counts = pc.list_value_length(table["n"]).to_numpy().astype(np.int64)
        words = pc.split_pattern(pa.array(_unpacked(table["words"], table["size"].to_pylist()), pa.binary()).cast(pa.string()), "\n")
        coded = words.flatten().dictionary_encode()
        names, codes = coded.dictionary, coded.indices.to_numpy()
        sizes = pc.list_value_length(words).to_numpy().astype(np.int64)
        shift = np.repeat(np.cumsum(sizes) - sizes, counts)
        packed = _unpacked(table["suffix"], (4 * depth * counts).tolist())
        local = np.concatenate([np.frombuffer(x, "<i4").reshape(depth, -1).T for x in packed])
        weight, level = flat["n"].to_numpy().astype(np.int64), flat["level"].to_numpy()
        node, live, path, out = np.zeros(len(local), np.int64), np.arange(len(local)), [], []
        for k in range(depth):
            live = live[local[live, k] > 0]
            word = np.zeros(len(local), np.int64)
            word[live] = codes[shift[live] + local[live, k] - 1]
            path.append(word)
            _, first, child = np.unique(node[live] * len(names) + word[live], return_index=True, return_inverse=True)
            node[live] = child
            total = np.bincount(child, weight[live], len(first)).astype(np.int64)  # exact below 2**53
            # Other groups hold the rest of a prefix that was extended, so its partial count is kept.
            found = np.flatnonzero((total >= least) | (level[live[first]] > k + 1))
            parts = [names.take(pa.array(x[live[first[found]]])) for x in path]
            phrase = pc.binary_join_element_wise(*parts, " ")
            out.append(pa.table({"phrase": phrase, "words": pa.array(np.full(len(found), k + 1), pa.int32()), "n": total[found]}))
        found = pa.concat_tables(out)
        return found.add_column(0, "lang", pa.array([table["lang"][0].as_py()] * len(found), pa.string()))

    return build


def phrase_counts(docs: DataFrame, least: int, max_words: int = 4, text: str = "text", lang: str = "lang", budget: int = MEMORY_BUDGET) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``max_words`` words found ``least`` times or more, and the number of words of each language.

    Returns ``(lang, phrase, words, n)`` and ``(lang, total)``.
    """
    spark = docs.sparkSession
    tx.bounded_batches(spark)
    docs = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("lang"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    words = cut_lineage(_prefix_counts(docs, 1, []))
    totals = words.groupBy("lang").agg(F.sum("n").alias("total"))
    total = words.agg(F.sum("n")).first()[0] or 0
    # Groups fill the budget half on average; a small corpus is still spread over all tasks.
    budget = max(1, min(budget, total // (2 * int(spark.conf.get("spark.sql.shuffle.partitions")))))

    def heavier(counted: DataFrame) -> np.ndarray:
        # At most total / budget prefixes of each length are heavy.
        return np.sort(counted.where(F.col("n") > budget).select("key").toPandas()["key"].to_numpy(np.int64)).view(np.uint64)

    frequent, heavy = [_filter(words.where(F.col("n") >= least))], [heavier(words)]
    pairs = cut_lineage(_prefix_counts(docs, 2, frequent).where(F.col("n") >= least))
    frequent.append(_filter(pairs))
    heavy.append(heavier(pairs))
    while len(heavy) < max_words - 1 and len(heavy[-1]):
        heavy.append(heavier(_prefix_counts(docs, len(heavy) + 1, frequent, heavy[-1])))
    dealt = _deal(docs, frequent, heavy, max(1, 2 * total // budget), max_words)
    trees = dealt.groupBy("lang", "part").applyInArrow(_subtree(max_words, least), "lang string, phrase string, words int, n long")
    counts = trees.groupBy("lang", "phrase", "words").agg(F.sum("n").alias("n")).where(F.col("n") >= least)
    return cut_lineage(counts), totals


def mine_collocations(docs: DataFrame, least: int = 30, top: int = 2000, max_words: int = 4, absorbed: int = 80, text: str = "text", lang: str = "lang") -> DataFrame:
    """The best collocations of each language: ``(lang, rank, phrase, a, l, r, n, score)``.

    Texts are lower-cased (A to Z) and cut into pieces at punctuation and line
    breaks, pieces into words at spaces and tabs.  A phrase of 2 to
    ``max_words`` words with ``a >= least`` occurrences is scored by its weakest
    cut in two: ``floor(2000000 * a / (l + r))`` with ``l`` and ``r`` the
    occurrences of its parts.  It is dropped when a longer phrase around it
    has at least ``absorbed`` percent of its occurrences.  ``n`` is the number
    of words of the language.

    A NULL language is ``und``; NULL and empty texts hold no words; an empty
    table gives no rows.  Repeated rows count each time.  Texts are read whole,
    a few megabytes of them at a time (a longer one alone).  Only the text and
    language columns are read, whatever else the table holds.
    """
    counts, totals = phrase_counts(docs, least, max_words, text, lang)
    phrases = counts.where("words > 1").withColumn("w", F.split("phrase", " "))
    part = lambda start, size: F.array_join(F.slice("w", start, size), " ")
    cuts = phrases.select("lang", "phrase", F.col("n").alias("a"), "w", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", part(F.lit(1), F.col("k")).alias("left"), part(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    known = splittable(counts.select("lang", "phrase", "n"))
    for side, name in (("left", "l"), ("right", "r")):
        cuts = cuts.join(known.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    exact = F.expr("2000000 * cast(a AS decimal(20,0)) div (cast(l AS decimal(20,0)) + r)")
    cuts = cuts.select("lang", "phrase", "a", "k", "l", "r", exact.alias("score"))
    scored = cuts.groupBy("lang", "phrase").agg(F.min(F.struct("score", "k", "a", "l", "r")).alias("c")).select("lang", "phrase", "c.*")

    inner = F.expr("flatten(transform(sequence(2, words - 1), s -> transform(sequence(1, words - s + 1), i -> array_join(slice(w, i, s), ' '))))")
    longer = phrases.where("words > 2").select("lang", F.explode(F.array_distinct(inner)).alias("phrase"), "n")
    longer = longer.groupBy("lang", "phrase").agg(F.max("n").alias("around"))
    kept = scored.join(longer, ["lang", "phrase"], "left").where(F.col("around").isNull() | F.expr(f"100 * cast(around AS decimal(20,0)) < {absorbed} * cast(a AS decimal(20,0))"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", F.col("total").alias("n"), "score")
