"""Corpus operators against brute force, round trips and held-out accuracy.

All texts, secrets and insults here are made up for the tests.
"""

import base64
import hashlib
import os
import re
import zlib
from collections import Counter

import corpus_pipeline
import numpy as np
import pyarrow as pa
import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from cadence.llm import byte_bpe, decontamination, language, masked_lm, near_duplicates, quality_rules, secrets, token_files, toxicity, weak_labels
from cadence.llm import text as tx

FOLDER = os.environ["TOKENIZER_DIR"]
SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string"
ENGLISH = "the quick brown fox jumps over the lazy dog while seven wise owls watch from the old oak tree near the river"
GERMAN = "der schnelle braune fuchs springt über den faulen hund während sieben weise eulen vom alten baum am fluss zusehen"
ODD = [None, "", " \n\t", "a", "ÀÉ 漢字 😀", "x" * 70_000, ENGLISH, ENGLISH, "It's  here.\r\n\nYes, no. 12,5 'll\x1c end "]


@pytest.fixture(scope="module")
def docs(spark):
    """Odd texts, a NULL id, a repeated row, and a column whose name operators also produce."""
    rows = [(None if i == 3 else i, text, None, "s", 1, "mine") for i, text in enumerate(ODD)]
    return spark.createDataFrame([*rows, rows[6]], SCHEMA)


def test_language(spark, docs):
    def some(words, lang, first):
        rng = np.random.default_rng(first)
        return [(first + i, " ".join(rng.permutation(words.split())[:12]), lang, "s", 1, "") for i in range(40)]

    train = spark.createDataFrame(some(ENGLISH, "en", 0) + some(GERMAN, "de", 100), SCHEMA)
    model = language.fit_languages(train)
    new = spark.createDataFrame(some(ENGLISH, "en", 500) + some(GERMAN, "de", 600), SCHEMA)
    assert all(r["lang"] == r["lang_pred"] and 0 <= r["score"] <= 1 for r in language.identify_language(new, model).collect())
    odd = language.identify_language(docs, model).collect()
    assert len(odd) == docs.count()
    assert all((r["lang_pred"] == "und") == (not re.search(r"[^\W\d_]", r["text"] or "")) for r in odd)
    untrained = language.identify_language(docs, language.fit_languages(train.limit(0)))
    assert {r["lang_pred"] for r in untrained.collect()} == {"und"}


def test_secrets(spark):
    key = "AKIA" + "Z9" * 8
    run = "aB3" * 9
    texts = [f"token=abc token: '12345678' {key}", "PaſSword=12345678 PASSWORD = x", f"{'0f' * 16} é api-key=abcdefgh", f"{run} alone", f"user: ann at https://db.test {run}", f"user: ann\n\n{run}", None, ""]
    found = secrets.find_secrets(spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "doc_id int, text string"))
    spans = {r["doc_id"]: [(s["kind"], r["text"][s["start"] : s["end"]]) for s in r["secrets"]] for r in found.collect()}
    assert spans[0] == [("assign", "token: '12345678"), ("access", key)]
    assert spans[1] == [] and spans[2] == [("hex", "0f" * 16)]
    assert spans[3] == [] and spans[4] == [("linked", run)] and spans[5] == [] and spans[6] == spans[7] == []
    masked = {r["doc_id"]: r["text"] for r in secrets.mask_secrets(found).collect()}
    assert masked[0] == "token=abc [SECRET]' [SECRET]" and masked[3] == texts[3] and masked[6] is None


def test_secrets_in_urls():
    run = "aB3" * 9  # made up, like all credentials here
    cases = {
        "see mongodb://ann:Pa55word@db.test/x now": ["Pa55word"],
        f"post to https://hooks.test/services/T00/{run}": [run],
        f"clone https://{run}@git.test/repo.git": [run],
        "get https://db.test/x?user=ann&pwd=Pa55word&page=2": ["Pa55word"],
        "read https://news.test:443/My-Blog/posts/2024/about?mail=ann@db.test": [],
        "auth: https://db.test/login": [],
    }
    for text, want in cases.items():
        assert [text[s[0] : s[2]] for s in secrets.linked_spans(text, secrets.base_spans(text), 300)] == want, text


def test_toxicity(spark, docs):
    rng = np.random.default_rng(4)
    words = ENGLISH.split()

    def text(bad):
        return " ".join([*rng.permutation(words)[:15], *["grumblehead"] * bad])

    rows = [(i, text(i % 3 == 0), int(i % 3 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id int, text string, toxic int")
    model = toxicity.fit_toxicity(table.where("doc_id < 300"))
    scored = toxicity.score_toxicity(table.where("doc_id >= 300"), model).collect()
    assert np.mean([r["toxic"] == r["predicted"] for r in scored]) > 0.95
    assert all(0 <= r["score"] <= 1 for r in toxicity.score_toxicity(docs, model).collect())
    assert toxicity.score_toxicity(docs, toxicity.fit_toxicity(table.limit(0))).where("predicted = 1").count() == 0


def test_toxicity_from_few_texts_and_of_rare_words(spark):
    """Made-up insults: one per toxic text, the second a rare one."""
    rng = np.random.default_rng(9)

    def rows(insults, n):
        texts = [" ".join(rng.permutation([*rng.permutation(ENGLISH.split())[:15], *([word] if word else [])])) for word in insults for _ in range(n)]
        return spark.createDataFrame([(i, text, int(insults[i // n] != "")) for i, text in enumerate(texts)], "doc_id int, text string, toxic int")

    few = toxicity.fit_toxicity(rows(["", "grumblehead"], 10))
    assert toxicity.score_toxicity(rows(["", "grumblehead"], 30), few).where("toxic <> predicted").count() <= 3
    common, rare = rows(["", "", "", "grumblehead"], 100), rows(["wobblesnout"], 6)
    model = toxicity.fit_toxicity(common.unionByName(rare))
    assert toxicity.score_toxicity(rows(["wobblesnout"], 20), model).where("predicted = 1").count() >= 18


def test_quality_statistics(docs):
    word = re.compile(r"[^\x20\x09-\x0D]+")
    for r in quality_rules.text_statistics(docs).collect():
        text = r["text"] or ""
        words, seen, repeats = word.findall(text), set(), 0
        for line in text.split("\n"):
            if word.search(line):
                repeats += line in seen
                seen.add(line)
        runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
        covered = {i + k for i, run in enumerate(runs) if runs.count(run) > 1 for k in range(3)}
        assert tuple(r["stats"]) == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), repeats, len(covered))


def plain_ngram_model(texts):
    """Modified Kneser-Ney probabilities by recursion over plain counts."""
    size = quality_rules.ORDER
    counts = {size: Counter()}
    for text in texts:
        padded = " " * (size - 1) + text
        counts[size].update(padded[i : i + size] for i in range(len(text)))
    for k in range(size - 1, 0, -1):
        counts[k] = Counter(gram[1:] for gram in counts[k + 1])
    taken = {k: [0, *quality_rules.discounts([sum(n == t for n in c.values()) for t in (1, 2, 3, 4)])] for k, c in counts.items()}

    def probability(gram, alphabet):
        if not gram:
            return 1 / (alphabet + 1)
        k, shorter = len(gram), probability(gram[1:], alphabet)
        after = [n for other, n in counts[k].items() if other[:-1] == gram[:-1]]
        if not after:
            return shorter
        n = counts[k][gram]
        return (n - taken[k][min(n, 3)] + sum(taken[k][min(x, 3)] for x in after) * shorter) / sum(after)

    return probability


def test_perplexity_equals_a_plain_model_of_the_other_half(spark):
    rng = np.random.default_rng(5)
    texts = [" ".join(rng.choice(ENGLISH.split(), rng.integers(1, 9))) for _ in range(30)] + ["", "漢字 😀", "a", "a"]
    halves = [[t for t in texts if zlib.crc32(t.encode()) & 1 == h] for h in (0, 1)]
    models, alphabet = [plain_ngram_model(half) for half in halves], len(set("".join(texts)) | {" "})
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None])], "doc_id int, text string")
    model = quality_rules.fit_ngrams(docs)
    shared = {r["doc_id"]: r["log_perplexity"] for r in quality_rules.score_perplexity(docs, model).collect()}
    joined = {r["doc_id"]: r["log_perplexity"] for r in quality_rules.score_perplexity(docs, model, max_shared=0).collect()}
    for i, text in enumerate([*texts, ""]):
        other, padded = models[1 - (zlib.crc32(text.encode()) & 1)], "    " + text
        want = -np.mean([np.log(other(padded[k : k + 5], alphabet)) for k in range(len(text))] or [0.0])
        assert shared[i] == pytest.approx(want, abs=1e-5)
        assert joined[i] == pytest.approx(want, abs=1e-5)


def test_quality_rules_reject_noise_and_keep_prose(spark, docs):
    rng = np.random.default_rng(6)
    chinese = "今天天气很好我们一起去公园散步看见许多花开了孩子们在草地上跑来跑去老人坐在树下喝茶聊天"

    chinese = [chinese[k : k + 3] for k in range(len(chinese) - 2)]

    def scrambled(text):
        letters = iter(rng.permutation(list(text.replace(" ", ""))))
        return "".join(" " if c == " " else next(letters) for c in text)

    rows = [(i, " ".join(rng.choice(words, 200)), lang) for i, (words, lang) in enumerate([(ENGLISH.split(), "en"), (chinese, "zh")] * 150)]
    rows += [(900 + i, scrambled(text), lang) for i, text, lang in rows[:4]]
    judged = quality_rules.apply_quality_rules(spark.createDataFrame(rows, "doc_id int, text string, lang string")).collect()
    assert not any(r["base_failed"] for r in judged)
    assert {r["doc_id"] for r in judged if not r["kept"]} == {900, 901, 902, 903}
    assert quality_rules.apply_quality_rules(docs).count() == docs.count()
    assert quality_rules.apply_quality_rules(docs.limit(0)).count() == 0


def test_tree_links_hold_dense_groups_together():
    rng = np.random.default_rng(2)
    centres = rng.integers(0, 2**64, 40, dtype=np.uint64)
    flips = np.uint64(1) << rng.integers(0, 64, (1500, 3), dtype=np.uint64)
    points = np.unique(np.concatenate([centres, rng.choice(centres, 1500) ^ np.bitwise_xor.reduce(flips, axis=1)]))
    _, a, b = near_duplicates._shard_links(pa.array([points.view(np.int64).tolist()], pa.list_(pa.int64())), 4)

    def groups(left, right):
        root = {int(p): int(p) for p in points.view(np.int64)}

        def find(x):
            while root[x] != x:
                x = root[x]
            return x

        for x, y in zip(left.tolist(), right.tolist()):
            x, y = sorted((find(x), find(y)))
            root[y] = x
        return {x: find(x) for x in root}

    i, j = np.nonzero(np.bitwise_count(points[:, None] ^ points) <= 4)
    assert groups(a, b) == groups(points[i].view(np.int64), points[j].view(np.int64))


def test_near_duplicates(spark, docs):
    words = ENGLISH.encode().split()
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i : i + 4]), 42) for i in range(len(words) - 3)]
    want = sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))
    assert near_duplicates.fingerprint(ENGLISH.upper().encode(), 4) == want
    groups = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs, 4, 4).collect()}
    assert groups[0] == groups[1] == groups[2] == 0 and groups[6] == groups[7] == 6
    kept = near_duplicates.drop_near_duplicates(docs, 4, 4)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or -1 for r in kept.where("doc_id is null or doc_id > 0").collect()) == [-1, 4, 5, 6, 8]
    assert near_duplicates.drop_near_duplicates(docs.limit(0), 4, 4).count() == 0


def test_decontamination(spark, docs):
    edited = ENGLISH.replace("brown", "red").replace("seven wise", "some")
    table = docs.select("doc_id", "text").union(spark.createDataFrame([(50, f"Before it. {edited} And after."), (51, GERMAN)], "doc_id bigint, text string"))
    items = spark.createDataFrame([(1, ENGLISH), (2, None), (3, "two words"), (1, ENGLISH)], "item_id bigint, text string")
    leaks = {r["doc_id"]: {(x["item_id"], round(x["score"], 1)) for x in r["leaks"]} for r in decontamination.find_benchmark_passages(table, items).collect()}
    assert leaks[6] == {(1, 1.0)} and [i for i, _ in leaks[50]] == [1] and not leaks[51] and not leaks[0] and not leaks[5]
    assert decontamination.find_benchmark_passages(table, items.limit(0)).where("size(leaks) > 0").count() == 0


def test_short_benchmark_items_match_whole_lines(spark):
    items = spark.createDataFrame([(1, "Name it!"), (2, "Why?"), (3, " "), (4, "name  it!"), (5, ENGLISH)], "item_id int, text string")
    texts = [f"{GERMAN}\n name it!\nmore", "Please name it! Then ask why? Twice.", "WHY?", "name\nit!", "why?\n\nName it!", None, ""]
    found = decontamination.find_benchmark_passages(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), items)
    leaks = {r["doc_id"]: [(x["item_id"], x["score"]) for x in r["leaks"]] for r in found.collect()}
    assert {i: sorted(x) for i, x in leaks.items() if x} == {0: [(1, 1.0), (4, 1.0)], 2: [(2, 1.0)], 4: [(1, 1.0), (2, 1.0), (4, 1.0)]}


def test_decontamination_finds_copies_with_most_ngrams_broken(spark):
    words = ENGLISH.split()[:18]
    edited = " ".join(f"other{i}" if i % 6 == 2 else word for i, word in enumerate(words))  # one word in six replaced
    table = spark.createDataFrame([(0, f"Before it. {edited} And after."), *[(i, " ".join(words)) for i in range(1, 4)]], "doc_id int, text string")
    found = decontamination.find_benchmark_passages(table, spark.createDataFrame([(1, " ".join(words))], "item_id int, text string"))
    assert {r["doc_id"]: [x["score"] for x in r["leaks"]] for r in found.collect()} == {0: [0.75], 1: [1.0], 2: [1.0], 3: [1.0]}


def test_byte_bpe(docs):
    with open(byte_bpe.ranks_path(), "rb") as file:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
    known = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    for r in byte_bpe.decode(byte_bpe.encode(docs)).collect():
        assert r["ids"] == known.encode_ordinary(r["text"] or "") and r["decoded"].decode() == (r["text"] or "")


def test_byte_bpe_encodes_a_few_texts_at_a_time(monkeypatch):
    with open(byte_bpe.ranks_path(), "rb") as file:
        content = file.read()
    known = tiktoken.Encoding("ranks", pat_str=byte_bpe.PATTERN, mergeable_ranks={t: r for r, t in byte_bpe.read_tokens(content).items()}, special_tokens={})
    texts = ["", "one two. one two.", "\nfirst  two spaces", "ends ", "a\n\n b", "x\ny z,\nx", "\u00a0odd \u00a0space", None, "one", " "]
    monkeypatch.setattr(byte_bpe, "STEP_BYTES", 8)
    steps = list(byte_bpe._steps(iter([pa.array(texts, pa.string())])))
    assert len(steps) >= 7
    codec = byte_bpe.ByteBpe(content)
    assert [ids for step in steps for ids in codec.encode(step).to_pylist()] == [known.encode_ordinary(text or "") for text in texts]
    assert codec.encode(pa.array([text or "" for text in texts]).slice(1, 5)).to_pylist() == [known.encode_ordinary(text) for text in texts[1:6]]


def test_word_encoder_encodes_each_part_once(monkeypatch):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    texts = ["", "One two. one  two.\nOne", "<|endoftext|> End", "<|ENDOFTEXT|> End", "caf\u00e9 CAFE\u0301 3.14, it's", "one"]
    known, encoder, learnt = Tokenizer.from_file(path), token_files.WordEncoder(path), []
    learn = encoder._learn
    monkeypatch.setattr(encoder, "_learn", lambda parts: (learnt.extend(parts), learn(parts)))
    monkeypatch.setattr(token_files, "REMEMBERED", 1)
    for _ in range(3):  # parts in use outlast the bound
        assert encoder.encode(pa.array(texts)).to_pylist() == [known.encode(text, add_special_tokens=False).ids for text in texts]
    assert len(learnt) == len(set(learnt))


def test_pipeline_tokens_give_the_text_back(spark, docs):
    texts = docs.where("text is not null")
    want = sorted(hashlib.sha256(r["text"].encode()).hexdigest() for r in texts.collect())
    assert sorted(r["decoded_sha256"] for r in corpus_pipeline.tokenize(spark, texts, "").collect()) == want


def test_token_blocks(monkeypatch):
    monkeypatch.setattr(token_files, "STEP", 2 * token_files.BLOCK)
    rng = np.random.default_rng(3)
    for n in (0, 1, 256, 1000):
        for top in (1, 300, 2**32):
            ids = np.where(rng.random(n) < 0.03, top - 1, rng.integers(0, min(top, 5000), n)).astype(np.uint32)
            out = pa.BufferOutputStream()
            writer = token_files.TokenWriter(out)
            for some in np.array_split(ids, 7):
                writer.write(some)
            writer.finish()
            file = token_files.TokenFile(pa.BufferReader(out.getvalue()))
            assert (file.read(0, n) == ids).all() and (file.read(n // 3, n // 2) == ids[n // 3 : n // 3 + n // 2]).all()


def test_token_files(docs):
    path = os.path.join(FOLDER, "word_bpe_49k.json")
    known, start = Tokenizer.from_file(path), 0
    files = token_files.write_token_files(docs, path, end_id=2)
    found = sorted(token_files.read_token_digests(files).collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in found] == [None, 0, 1, 2, 4, 5, 6, 6, 7, 8]
    for r in found:
        text = ODD[3 if r["doc_id"] is None else r["doc_id"]] or ""
        ids = [*known.encode(text, add_special_tokens=False).ids, 2]
        assert (r["start"], r["n_tokens"], r["ids_crc32"]) == (start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes()))
        start += len(ids)


def test_masked_network_prefers_usual_order(spark, docs):
    usual = spark.createDataFrame([(i, " ".join([ENGLISH] * 5)) for i in range(60)], "doc_id int, text string")
    model = masked_lm.fit_masked(usual, every=2)
    shuffled = " ".join(np.random.default_rng(1).permutation(ENGLISH.split()))
    a, b = (r["log_likelihood"] for r in masked_lm.score_masked(spark.createDataFrame([(0, ENGLISH), (1, shuffled)], "doc_id int, text string"), model).orderBy("doc_id").collect())
    assert a > b
    assert masked_lm.score_masked(docs, model).where("n_words = 0 and log_likelihood = 0").count() == 3


def test_rare_words_keep_their_own_counts(spark, monkeypatch):
    monkeypatch.setattr(masked_lm, "VOCABULARY", 1)
    names = [f"w{i}" for i in range(200)]
    keys = tx.words(next(tx.steps(pa.array(names))), lower=True).key
    often, once = [name for name, key in zip(names, keys) if key % 64 == keys[0] % 64][:2]  # of one class
    corpus = spark.createDataFrame([(" ".join([often] * 50 + [once] + ["the"] * 99),)], "text string")
    scored = masked_lm.score_masked(spark.createDataFrame([(often,), (once,), (once,), (None,)], "text string"), masked_lm.fit_masked(corpus))
    a, b, c = (r["log_likelihood"] for r in scored.where("n_words = 1").orderBy(F.desc("log_likelihood")).collect())
    assert abs(a - b - np.log(50)) < 1e-6 and b == c and scored.count() == 4


def test_masked_network_learns_every_position(spark):
    cycle = " ".join([" ".join(ENGLISH.split()[:6] + GERMAN.split()[:10])] * 200)
    corpus = spark.createDataFrame([(cycle,)] * 40, "text string")
    scored = masked_lm.score_masked(corpus, masked_lm.fit_masked(corpus)).first()
    assert scored["log_likelihood"] / scored["n_words"] > -0.5


def test_contexts_and_training_step_equal_plain_ones():
    rng = np.random.default_rng(3)
    row = np.repeat(np.arange(6), [1, 2, 3, 0, 40, 1])
    classes = rng.integers(1, masked_lm.CLASSES, len(row))
    around = masked_lm._contexts(classes, row)
    assert around.tolist() == [[classes[i + d] if 0 <= i + d < len(row) and row[i + d] == row[i] else 0 for d in masked_lm.AROUND] for i in range(len(row))]
    rows = rng.normal(0, 0.1, ((len(masked_lm.AROUND) + 1) * masked_lm.CLASSES, masked_lm.HIDDEN + 1)).astype(np.float32)
    space = masked_lm._space(len(row))
    loss = lambda r: -masked_lm._log_p(r, around, classes, space).astype(float).mean()
    after, memory = rows.copy(), np.zeros_like(rows)
    masked_lm._train_step(after, memory, around, classes, 0.0, space)
    assert (after == rows).all()
    for cell in [(classes[9], 3), (2 * masked_lm.CLASSES + classes[9], 5), (4 * masked_lm.CLASSES + classes[9], 7), (4 * masked_lm.CLASSES + classes[9], masked_lm.HIDDEN)]:
        up, down = rows.copy(), rows.copy()
        up[cell] += 0.01
        down[cell] -= 0.01
        assert abs(abs(loss(up) - loss(down)) / 0.02 - memory[cell] ** 0.5) < 2e-4
    assert masked_lm._contexts(classes[:1], row[:1]).tolist() == [[0] * 4] and len(masked_lm._contexts(classes[:0], row[:0])) == 0


def test_weak_labels(spark, docs):
    counts = np.array([900.0, 60.0, 40.0])
    good = weak_labels.estimate_quality(["+++.", "--+-", "+--."], counts)
    assert good[0] > 0.9 and good[1] < 0.1
    model = weak_labels.fit_quality(docs)
    assert weak_labels.score_quality(docs, model).where("score between 0 and 1").count() == docs.count()
    assert weak_labels.score_quality(docs.limit(0), weak_labels.fit_quality(docs.limit(0))).count() == 0
