"""Byte-level BPE encoding in linear time, and decoding.

A piece of text is cut into tokens without replaying merges.  An Aho-Corasick
automaton over the vocabulary (bytes read as Latin-1 characters) gives the row
of longest tokens.  Where two neighbours in it are incompatible, the encoder
takes the next shorter token instead and steps back when none is left.  Two
adjacent tokens are compatible if merging their joined bytes yields exactly
those two; a row of pairwise compatible tokens is the one that the merges would
produce.  Compatibility and encoded pieces are remembered, within bounds.
"""

from __future__ import annotations

import base64
import os
import sys
from collections.abc import Callable, Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cadence.llm import text as tx

cloudpickle.register_pickle_by_value(sys.modules[__name__])

#: Split pattern that the rank files were trained with.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Entries that each memo of a worker takes before the oldest ones go.
REMEMBERED = 100_000
#: Bytes of text that are encoded at once.
STEP_BYTES = 1 << 20


def ranks_path(folder: str | None = None) -> str:
    """The 50k-token rank file in ``folder``, by default in ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")


class _Memo(dict):
    """A dict that computes missing values and holds at most twice ``REMEMBERED``; entries in use survive."""

    def __init__(self, compute):
        self.compute = compute
        self.old = {}

    def __missing__(self, key):
        if len(self) >= REMEMBERED:
            self.old = dict(self)
            self.clear()
        value = self[key] = self.old[key] if key in self.old else self.compute(key)
        return value


def read_tokens(ranks: bytes) -> dict[int, bytes]:
    """The bytes of each token in a rank file (a base64 token and its rank on each line)."""
    return {int(rank): base64.b64decode(token) for token, rank in map(bytes.split, filter(None, ranks.splitlines()))}


def join_tokens(tokens: dict[int, bytes], ids: np.ndarray) -> bytes:
    """The bytes that a row of tokens stands for."""
    return b"".join(map(tokens.__getitem__, ids.tolist()))


class ByteBpe:
    """Encoder for the content of one rank file."""

    def __init__(self, ranks: bytes):
        self.tokens = read_tokens(ranks)
        self.ranks = {token: rank for rank, token in self.tokens.items()}
        self.sizes = {rank: len(token) for rank, token in self.tokens.items()}
        self.automaton = ahocorasick.Automaton()
        for token, rank in self.ranks.items():
            self.automaton.add_word(token.decode("latin-1"), rank)
        self.automaton.make_automaton()
        self.find = regex.compile(PATTERN).findall
        self.edges = _Memo(self._token_edges)
        self.shorter = _Memo(self._shorter)
        self.compatible = _Memo(lambda pair: self._compatible(*pair))
        self.pieces = _Memo(self.encode_piece)
        self.parts = _Memo(self._encode_part)

    def merge(self, piece: bytes) -> Iterator[list[bytes]]:
        """Plain BPE: the parts of ``piece`` before and after each merge of the adjacent pair of lowest rank."""
        parts = [piece[i : i + 1] for i in range(len(piece))]
        while True:
            yield parts
            rank, i = min(((self.ranks.get(a + b, sys.maxsize), i) for i, (a, b) in enumerate(zip(parts, parts[1:]))), default=(sys.maxsize, 0))
            if rank == sys.maxsize:
                return
            parts = [*parts[:i], parts[i] + parts[i + 1], *parts[i + 2 :]]

    def _token_edges(self, token: int) -> tuple[list, list] | None:
        """First and last parts that a token passes through, each with the ranks at which it appears and vanishes."""
        states = list(self.merge(self.tokens[token]))
        if len(states[-1]) > 1:
            return None  # merges never produce this token
        edges = []
        for end in (0, -1):
            chain_ = list(dict.fromkeys(parts[end] for parts in states))
            born = [-1, *(self.ranks[part] for part in chain_[1:])]
            edges.append(list(zip(chain_, born, [*born[1:], sys.maxsize], strict=True)))
        return edges[0], edges[1]

    def _compatible(self, left: int, right: int) -> bool:
        """Whether merging the bytes of two tokens together leaves exactly these two."""
        if self.edges[left] is None or self.edges[right] is None:
            return False
        for a, a_born, a_gone in self.edges[left][1]:
            for b, b_born, b_gone in self.edges[right][0]:
                joint = self.ranks.get(a + b)
                if joint is not None:
                    when = max(joint, a_born, b_born)
                    if when < a_gone and (when < b_gone or when == b_gone == joint):  # of equal ranks the left pair merges first
                        return False
        return True

    def _shorter(self, token: int) -> int | None:
        """The longest token that is a proper prefix of this one."""
        data = self.tokens[token]
        return next((self.ranks[data[:n]] for n in range(len(data) - 1, 0, -1) if data[:n] in self.ranks), None)

    def encode_piece(self, piece: str) -> tuple[int, ...]:
        """Tokens of one match of the split pattern."""
        data = piece.encode()
        whole = self.ranks.get(data)
        if whole is not None:
            return (whole,)
        chars = piece if len(piece) == len(data) else data.decode("latin-1")
        compatible, sizes, longest = self.compatible, self.sizes, self.automaton.iter_long
        row = [token for _, token in longest(chars)]
        tokens: list[int] = []
        dead = set()  # bytes from which no compatible row leads to the end
        at, token, k = 0, row[0], 0  # k: place of the token in the row of longest ones, -1 if it is a shorter one
        while True:
            end = at + sizes[token]
            if end not in dead and (not tokens or compatible[tokens[-1], token]):
                tokens.append(token)
                if end == len(data):
                    return tuple(tokens)
                at, k = end, k + 1
                if not k:
                    row = [token for _, token in longest(chars, at)]
                token = row[k]
                continue
            token, k = self.shorter[token], -1
            while token is None:
                dead.add(at)
                at -= sizes[tokens[-1]]
                token = self.shorter[tokens.pop()]

    def _encode_part(self, part: str) -> tuple[int, ...] | None:
        """Tokens of a line break and its next word, or of a space and ``part``; None if more white space may join it."""
        if part.isalpha():
            return self.encode_piece(" " + part)
        if part[-1:] in (".", ",") and part[:-1].isalpha():
            return self.parts[part[:-1]] + self.pieces[part[-1]]
        words = part[1:] if part[:1] == "\n" else part
        if not words or words[0].isspace() or words[-1].isspace():
            return None
        return tuple(chain.from_iterable(map(self.pieces.__getitem__, self.find(part if words is not part else " " + part))))

    def _encode_whole(self, text: str) -> list[int]:
        return list(chain.from_iterable(map(self.pieces.__getitem__, self.find(text))))

    def encode(self, column: pa.Array) -> pa.ListArray:
        """Token ids of each text in a column without NULLs.

        A single space or line break between two other characters always begins
        a new piece, so texts are cut there first and each distinct part is
        encoded once.
        """
        distinct, codes, offsets = tx.parts(pc.replace_substring(column, "\n", " \n"))
        rows = list(map(self.parts.__getitem__, distinct))
        open_ends = np.fromiter((row is None for row in rows), bool, len(rows))
        # No space precedes a text's first part, which is encoded for itself, or with all others if white space runs on.
        codes, first = codes.copy(), offsets[:-1]
        heads = [distinct[code] for code in codes[first]]
        codes[first] = len(rows) + np.arange(len(heads))
        joined = np.append(open_ends, [not head or head[-1].isspace() for head in heads])[codes]
        whole = np.logical_or.reduceat(joined, first) if len(heads) else joined
        codes[np.repeat(whole, np.diff(offsets))] = len(rows) + len(heads)
        codes[first] = len(rows) + np.arange(len(heads))
        texts = [column[i].as_py() if all_ else head for i, (head, all_) in enumerate(zip(heads, whole.tolist()))]
        rows = [row or () for row in rows] + [self._encode_whole(text) for text in texts] + [()]
        return tx.join_rows(rows, codes, offsets)


def _from_file(path: str, make: Callable[[bytes], object]) -> object:
    """What ``make`` builds from a file's content, once in each worker."""

    def load() -> object:
        with open(path, "rb") as file:
            return make(file.read())

    return tx.per_worker((make.__name__, path), load)


def _steps(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """A few texts at a time, so that neither a worker nor Spark holds the tokens of a whole batch; NULL reads as empty."""
    for column in columns:
        yield from tx.slices(pc.fill_null(column, ""), STEP_BYTES)


def _decoded(tokens: dict[int, bytes], ids: pa.ListArray) -> pa.Array:
    """The bytes that each list of tokens stands for; none for NULL."""
    return pa.array([join_tokens(tokens, value.values.to_numpy()) if value.is_valid else b"" for value in ids], pa.binary())


def encode(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids``, the tokens of every text, without special tokens; none for NULL and empty texts.

    ``ranks`` is a rank file that every worker can read, by default that of
    :func:`ranks_path`.  An existing ``ids`` column is replaced.
    """
    tx.bounded_batches(docs.sparkSession)
    path = ranks or ranks_path()

    @F.arrow_udf("array<int>")
    def encoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _from_file(path, ByteBpe)
        for texts in _steps(columns):
            yield codec.encode(texts)

    return docs.withColumn("ids", encoded(F.col(text)))


def decode(docs: DataFrame, ranks: str | None = None, ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the tokens in ``ids`` stand for; a NULL list gives no bytes."""
    tx.bounded_batches(docs.sparkSession)
    path = ranks or ranks_path()

    @F.arrow_udf("binary")
    def decoded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        tokens = _from_file(path, read_tokens)
        for column in columns:
            yield _decoded(tokens, column)

    return docs.withColumn("decoded", decoded(F.col(ids)))


def encode_and_decode(docs: DataFrame, ranks: str | None = None, text: str = "text") -> DataFrame:
    """Add ``ids`` and ``decoded`` as :func:`encode` and :func:`decode` do, in one step and with one worker for each task."""
    tx.bounded_batches(docs.sparkSession)
    path = ranks or ranks_path()

    @F.arrow_udf("struct<ids:array<int>,decoded:binary>")
    def coded(columns: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = _from_file(path, ByteBpe)
        for texts in _steps(columns):
            ids = codec.encode(texts)
            yield pa.StructArray.from_arrays([ids, _decoded(codec.tokens, ids)], ["ids", "decoded"])

    return docs.withColumn("_coded", coded(F.col(text))).withColumns({"ids": F.col("_coded.ids"), "decoded": F.col("_coded.decoded")}).drop("_coded")
