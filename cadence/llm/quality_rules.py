"""Quality rules: word and repetition statistics, and character perplexity bands.

The statistics reject texts that are too short or mostly repeat themselves.
The rest is judged by a model of five-character sequences with modified
Kneser-Ney smoothing, counted by Spark over the whole corpus: text of a language
has a typical perplexity, and documents far above it (noise) or far below it
(mechanical repetition) are rejected.  Each half of the corpus is judged by the
other, so that an odd text does not vouch for itself.
"""

from __future__ import annotations

import sys
import zlib
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cadence.llm import text as tx
from cadence.operators.components import splittable
from cadence.session import cut_lineage

cloudpickle.register_pickle_by_value(sys.modules[__name__])

SYMBOLS = b"#*$%&|<>"
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
#: Characters of an n-gram.
ORDER = 5
#: N-grams that a worker keeps at hand.
SLOTS = 1 << 20


def _member(chars: bytes) -> np.ndarray:
    table = np.zeros(256, bool)
    table[list(chars)] = True
    return table


def _repeated(keys: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each (row, key): whether it occurs again anywhere, and whether it occurred before."""
    joint = tx.mix(keys + rows.astype(np.uint64) * np.uint64(0x2545F4914F6CDD1D))
    order = np.argsort(joint, kind="stable")
    same = joint[order[1:]] == joint[order[:-1]]
    twice, earlier = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    earlier[order[1:][same]] = True
    return twice, earlier


def _stats(texts: tx.Texts) -> np.ndarray:
    """The five statistics of each text, one row each in the order of ``STATS``."""
    data, n = texts.data, len(texts)
    w = tx.words(texts)
    word_bytes = ~_member(tx.SPACES)[data]
    has_word = np.concatenate([[0], np.cumsum(word_bytes)])
    breaks = np.flatnonzero(data == 10)
    starts = np.unique(np.concatenate([texts.offsets[:-1], breaks + 1]))
    starts = starts[starts < len(data)]
    ends = np.append(starts, len(data))[1:]
    ends = ends - (data[ends - 1] == 10)  # the line break is no part of its line
    rows = np.searchsorted(texts.offsets, starts, "right") - 1
    full = has_word[ends] > has_word[starts]
    starts, ends, rows = starts[full], ends[full], rows[full]
    _, earlier = _repeated(tx.span_keys(data, starts, ends), rows)
    keys, at = tx.windows(w, 3)
    twice, _ = _repeated(keys, w.row[at])
    covered = np.zeros(len(w.key), bool)
    for k in range(3):
        covered[at[twice] + k] = True
    return np.stack([
        np.bincount(w.row, minlength=n),
        texts.count(word_bytes & ((data & 0xC0) != 0x80)),
        texts.count(_member(SYMBOLS)[data]),
        np.bincount(rows[earlier], minlength=n),
        np.bincount(w.row[covered], minlength=n),
    ])


def text_statistics(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add the statistics of ``STATS`` as a struct column ``stats``; NULL texts count as empty.

    Words are runs without ASCII white space.  ``word_chars`` counts their
    characters, ``n_symbols`` markup-like characters, ``n_dup_lines`` lines with
    a word that equal an earlier one, and ``n_repeat_words`` the words inside
    three-word windows that occur at least twice in the text.
    """
    tx.bounded_batches(docs.sparkSession)

    @F.arrow_udf(f"struct<{','.join(f'{name}:bigint' for name in STATS)}>")
    def measure(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for column in columns:
            parts = [_stats(texts) for texts in tx.steps(column)] or [np.zeros((len(STATS), 0), np.int64)]
            yield pa.StructArray.from_arrays([pa.array(x.astype(np.int64)) for x in np.concatenate(parts, axis=1)], list(STATS))

    return docs.withColumn("stats", measure(F.col(text)))


def _characters(texts: tx.Texts) -> tuple[list[np.ndarray], np.ndarray]:
    """The characters of every n-gram, first to last, one n-gram ending at each character; and text offsets.

    Texts begin after spaces.
    """
    points = tx.code_points(texts, lower=False)
    heads = np.unique(points.offsets[:-1])
    columns = [points.data]
    for back in range(1, ORDER):
        before = np.full_like(points.data, 32)
        before[back:] = points.data[:-back]
        for k in range(back):
            before[(heads + k)[heads + k < len(before)]] = 32
        columns.append(before)
    return columns[::-1], points.offsets


def _keys(characters: list[np.ndarray]) -> np.ndarray:
    """A 64-bit key of each n-gram; never 0, which marks a free slot."""
    key = characters[0].astype(np.uint64)
    for column in characters[1:]:
        key = key * np.uint64(0x100000001B3) + column
    return tx.mix(key * np.uint64(0x9E3779B97F4A7C15)) | np.uint64(1)


def _halves(texts: tx.Texts) -> np.ndarray:
    """The half of the corpus, 0 or 1, that each text belongs to; equal texts share one."""
    cuts = texts.offsets.tolist()
    return np.array([zlib.crc32(texts.data[a:b]) & 1 for a, b in pairwise(cuts)], np.int64)


def _strings(characters: np.ndarray) -> list[str]:
    """The n-grams whose characters are the rows of an array."""
    joined = characters.astype("<u4").tobytes().decode("utf-32-le")
    return [joined[k : k + ORDER] for k in range(0, len(joined), ORDER)]


class _Counts:
    """Counts n-grams by half in a table with one slot per key; those whose slot is taken are handed back."""

    def __init__(self) -> None:
        self.keys = np.zeros(SLOTS, np.uint64)
        self.characters = np.zeros((SLOTS, ORDER), np.uint32)
        self.times = np.zeros(2 * SLOTS, np.int64)

    def add(self, texts: tx.Texts) -> tuple[np.ndarray, np.ndarray]:
        """Count the n-grams of some texts; return the characters and counts by half of those without a slot."""
        characters, offsets = _characters(texts)
        keys, half = _keys(characters), np.repeat(_halves(texts), np.diff(offsets))
        slot = (keys >> np.uint64(1)).astype(np.int64) & (SLOTS - 1)
        new = np.flatnonzero(self.keys[slot] != keys)
        free = new[self.keys[slot[new]] == 0]
        _, first = np.unique(slot[free], return_index=True)
        free = free[first]
        self.keys[slot[free]] = keys[free]
        self.characters[slot[free]] = np.stack([x[free] for x in characters], axis=1)
        known = self.keys[slot] == keys
        np.add.at(self.times, 2 * slot[known] + half[known], 1)
        rest = np.flatnonzero(~known)
        _, first, group = np.unique(keys[rest], return_index=True, return_inverse=True)
        times = np.bincount(2 * group + half[rest], minlength=2 * len(first)).reshape(-1, 2)
        return np.stack([x[rest[first]] for x in characters], axis=1), times


def count_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, n0, n1)``: how often each run of ``ORDER`` characters occurs in either half of the texts."""
    tx.bounded_batches(docs.sparkSession)

    def rows(characters: np.ndarray, times: np.ndarray) -> pa.RecordBatch:
        return pa.record_batch({"gram": pa.array(_strings(characters), pa.string()), "n0": times[:, 0], "n1": times[:, 1]})

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = _Counts()
        for batch in batches:
            for texts in tx.steps(batch.column(0)):
                characters, times = counts.add(texts)
                if len(times):
                    yield rows(characters, times)
        used = np.flatnonzero(counts.keys)
        for some in np.array_split(used, len(used) // 100_000 + 1):
            yield rows(counts.characters[some], counts.times.reshape(-1, 2)[some])

    found = docs.select(text).mapInArrow(count, "gram string, n0 bigint, n1 bigint")
    return found.groupBy("gram").agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))


def discounts(tallies: list[int]) -> list[float]:
    """What modified Kneser-Ney smoothing takes from counts of 1, 2 and more, given how many n-grams occur 1 to 4 times."""
    one, two, three, four = (max(n, 1) for n in tallies)
    y = one / (one + 2 * two)
    raw = (1 - 2 * y * two / one, 2 - 3 * y * three / two, 3 - 4 * y * four / three)
    return [min(max(d, 0.1), k - 0.05) for k, d in enumerate(raw, 1)]


def fit_ngrams(docs: DataFrame, text: str = "text") -> DataFrame:
    """``(gram, log_p0, log_p1)``: log probability of an n-gram's last character after the others.

    ``log_p0`` is for texts of half 0 and counts only those of half 1, and the
    reverse, so no text is judged by a model that has seen it.  Every n-gram of
    either half has a row, with lower orders already mixed in.
    """
    levels = {ORDER: cut_lineage(count_ngrams(docs, text))}
    for size in range(ORDER - 1, 0, -1):  # lower orders count the distinct characters before them
        shorter = levels[size + 1].groupBy(F.substring("gram", 2, size).alias("gram"))
        levels[size] = cut_lineage(shorter.agg(*[F.count_if(F.col(n) > 0).alias(n) for n in ("n0", "n1")]))
    lower = levels[1].select(F.lit("").alias("ending"), *[F.lit(1 / (levels[1].count() + 1)).alias(f"lower{h}") for h in (0, 1)]).limit(1)
    for size in range(1, ORDER + 1):
        tallies = levels[size].agg(*[F.count_if(F.col(f"n{h}") == k) for h in (0, 1) for k in (1, 2, 3, 4)]).first()
        context = Window.partitionBy(F.substring("gram", 1, size - 1))  # at most one row per character of the alphabet
        mixed = levels[size].withColumn("ending", F.substring("gram", 2, size - 1)).join(lower, "ending")
        for h in (0, 1):
            n, off = F.col(f"n{h}"), discounts(list(tallies[4 * h : 4 * h + 4]))
            taken = F.when(n == 0, 0.0).when(n == 1, off[0]).when(n == 2, off[1]).otherwise(off[2])
            total, freed = F.sum(n).over(context), F.sum(taken).over(context)
            mixed = mixed.withColumn(f"p{h}", F.when(total > 0, (n - taken + freed * F.col(f"lower{h}")) / total).otherwise(F.col(f"lower{h}")))
        lower = mixed.select(F.col("gram").alias("ending"), F.col("p0").alias("lower0"), F.col("p1").alias("lower1"))
    return cut_lineage(lower.select(F.col("ending").alias("gram"), F.log("lower1").alias("log_p0"), F.log("lower0").alias("log_p1")))


def _sorted_arrays(model: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the model's n-grams, and their log probabilities by half."""
    rows = model.toArrow()
    joined = "".join(rows["gram"].to_pylist()).encode("utf-32-le")
    keys = _keys(list(np.frombuffer(joined, "<u4").reshape(-1, ORDER).T))
    order = np.argsort(keys)
    return keys[order], np.stack([rows[f"log_p{h}"].to_numpy() for h in (0, 1)], axis=1).astype(np.float32)[order]


class _Lookup:
    """Finds log probabilities in the sorted arrays, keeping the n-grams looked up last at hand."""

    def __init__(self, keys: np.ndarray, log_p: np.ndarray):
        self.all_keys, self.all_log_p = keys, log_p
        self.keys, self.log_p = np.zeros(SLOTS, np.uint64), np.zeros((SLOTS, 2), np.float32)

    def log_perplexity(self, texts: tx.Texts) -> np.ndarray:
        characters, offsets = _characters(texts)
        keys, half = _keys(characters), np.repeat(_halves(texts), np.diff(offsets))
        slot = (keys >> np.uint64(1)).astype(np.int64) & (SLOTS - 1)
        found = self.log_p[slot, half]
        new = np.flatnonzero(self.keys[slot] != keys)
        some, group = np.unique(keys[new], return_inverse=True)
        log_p = self.all_log_p[np.searchsorted(self.all_keys, some)]
        found[new] = log_p[group, half[new]]
        at = (some >> np.uint64(1)).astype(np.int64) & (SLOTS - 1)
        _, last = np.unique(at, return_index=True)
        self.keys[at[last]], self.log_p[at[last]] = some[last], log_p[last]
        sums = np.concatenate([[0.0], np.cumsum(found, dtype=float)])
        return -np.diff(sums[offsets]) / np.maximum(np.diff(offsets), 1)


def score_perplexity(docs: DataFrame, model: DataFrame, text: str = "text", max_shared: int = 4_000_000) -> DataFrame:
    """Add ``log_perplexity``: mean negative log probability of a character; 0 for NULL and empty texts.

    ``model`` comes from :func:`fit_ngrams` over the same texts.  Up to
    ``max_shared`` n-grams it is sent to every executor as sorted arrays of 16
    bytes each; a larger one is joined with the n-grams of the texts instead.
    """
    tx.bounded_batches(docs.sparkSession)
    if model.count() > max_shared:
        return _join_perplexity(docs, model, text)
    shared = docs.sparkSession.sparkContext.broadcast(_sorted_arrays(model))

    @F.arrow_udf("double")
    def score(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        lookup = tx.per_worker("n-grams", lambda: _Lookup(*shared.value))
        for column in columns:
            yield pa.array(np.concatenate([np.zeros(0), *map(lookup.log_perplexity, tx.steps(column))]))

    return docs.withColumn("log_perplexity", score(F.col(text)))


def _join_perplexity(docs: DataFrame, model: DataFrame, text: str) -> DataFrame:
    """:func:`score_perplexity` for a model of any size: each different text's n-grams meet it in a join."""

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            done = 0
            for texts in tx.steps(batch.column(1)):
                characters, offsets = _characters(texts)
                row = np.repeat(np.arange(len(texts)), np.diff(offsets))
                _, first, times = np.unique(_keys(characters) + row.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15), return_index=True, return_counts=True)
                names = batch.column(0).slice(done, len(texts)).take(pa.array(row[first]))
                grams = pa.array(_strings(np.stack([x[first] for x in characters], axis=1)), pa.string())
                yield pa.record_batch({"digest": names, "half": _halves(texts)[row[first]], "gram": grams, "times": times})
                done += len(texts)

    named = docs.withColumn("_digest", F.sha2(F.coalesce(F.col(text), F.lit("")), 256))
    parts = named.select("_digest", text).dropDuplicates(["_digest"]).mapInArrow(split, "digest string, half bigint, gram string, times bigint")
    log_p = F.when(F.col("half") == 0, F.col("log_p0")).otherwise(F.col("log_p1")).cast("float")
    means = parts.join(model, "gram").groupBy("digest").agg((-F.sum(F.col("times") * log_p) / F.sum("times")).alias("_mean"))
    scored = named.join(splittable(means), F.col("_digest") == F.col("digest"), "left")
    return scored.withColumn("log_perplexity", F.coalesce("_mean", F.lit(0.0))).drop("_digest", "digest", "_mean")


def apply_quality_rules(
    docs: DataFrame, text: str = "text", lang: str = "lang", min_words: int = 50, max_repeat_percent: int = 50, width: float = 10.0
) -> DataFrame:
    """Add ``stats``, ``log_perplexity``, ``base_failed`` and ``kept`` to every row.

    ``base_failed`` marks texts under ``min_words`` words or with more than
    ``max_repeat_percent`` of their words in repeated windows.  The others are
    kept if their log perplexity lies within ``width`` median deviations of
    their language's median, both taken over all such texts; the band widens
    for texts under 300 words, whose means vary more.  Rows without a language
    form a group of their own.  Existing columns of these names are
    replaced.
    """
    model = fit_ngrams(docs, text)
    words, repeats = F.col("stats.n_words"), F.col("stats.n_repeat_words")
    measured = score_perplexity(text_statistics(docs, text), model, text)
    measured = measured.withColumn("base_failed", (words < min_words) | (100 * repeats > max_repeat_percent * words))
    group = F.coalesce(F.col(lang), F.lit(""))
    narrow = measured.where(~F.col("base_failed")).groupBy(group.alias("lang"))
    cuts = narrow.agg(F.percentile_approx("log_perplexity", [0.25, 0.5, 0.75], 2000).alias("q")).collect()
    middle, spread = F.lit(None).cast("double"), F.lit(None).cast("double")
    for r in cuts:
        deviation = max(r["q"][2] - r["q"][0], 0.02) / 2  # half the quartile range
        middle = F.when(group == r["lang"], r["q"][1]).otherwise(middle)
        spread = F.when(group == r["lang"], width * deviation).otherwise(spread)
    typical = F.coalesce(F.abs(F.col("log_perplexity") - middle) <= spread * F.sqrt(F.greatest(F.lit(1.0), 300 / words)), F.lit(True))
    return measured.withColumn("kept", ~F.col("base_failed") & typical)
