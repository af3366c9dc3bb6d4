"""Byte-pair encoding by a deterministic automaton over tokens.

The automaton accepts exactly the token sequences that the merge rules
produce. It starts with the single bytes, any of which may follow any other.
Each merge u + v -> w, in rank order, applies one gadget:

* w may follow whatever u may follow, and after w goes on as after v;
* v may no longer follow u.

A state is the last token read. What may not follow it is kept as ranges: the
tokens are numbered so that all tokens that begin with v and arise after a
given merge are neighbours, so one merge adds one range. A state made by a
merge shares the ranges its right half had at that time.

A word is encoded by following arcs whose labels spell it. Each prefix of a
word has one path, so every position has one state: short words take their
transitions together from tables, column by column, and long ones one at a
time, both in time linear in the length. Decoding emits the labels.

Odd rows: a null text counts as empty and has no tokens; repeated rows are
encoded alike; an empty table gives no rows; other columns are not read.
"""

from __future__ import annotations

import gc
import hashlib
import json
import re
from bisect import bisect_right
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession

from policyflow.llm.tables import table, text_or_empty
from policyflow.llm.token_pieces import PieceEncoder, read_tokenizer

# How byte-level tokenizers split a text into words before merging.
WORDS = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
START = -1
# Bytes up to which words are encoded together; a character has four at most.
SHORT = 128
# Short words that are encoded together, of about equal length: under 40 MB.
TOGETHER = 20_000
STATE_SHIFT = 20
ROWS = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in the vocabulary file."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(rest)}


class TokenAutomaton:
    """The automaton of a byte-level BPE vocabulary in the JSON format of the
    tokenizers library, with its special tokens."""

    def __init__(self, tokenizer_json: str):
        spec = json.loads(tokenizer_json)
        letters = byte_letters()
        vocab = spec["model"]["vocab"]
        merges = [m if isinstance(m, list) else m.split(" ") for m in spec["model"]["merges"]]
        self.labels = {i: bytes(letters[c] for c in token) for token, i in vocab.items()}
        self.special = {t["content"]: t["id"] for t in spec.get("added_tokens", [])}
        self.labels |= {i: content.encode() for content, i in self.special.items()}
        self._compile([(vocab[u], vocab[v], vocab[u + v]) for u, v in merges], [vocab[c] for c in letters])
        self._words = regex.compile(WORDS)
        self._special = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def _compile(self, merges: list[tuple[int, int, int]], alphabet: list[int]) -> None:
        begun_by: dict[int, list[int]] = {}
        for u, _, w in merges:
            begun_by.setdefault(u, []).append(w)
        # Number the tokens: each before those it begins, the newest of these first.
        self.number: dict[int, int] = {}
        order, todo = [], alphabet[::-1]
        while todo:
            token = todo.pop()
            self.number[token] = len(order)
            order.append(token)
            todo += begun_by.get(token, ())
        count = dict.fromkeys(order, 1)
        begins = {w: u for u, _, w in merges}
        for token in reversed(order):
            if token in begins:
                count[begins[token]] += count[token]
        end = {t: self.number[t] + count[t] for t in order}  # of those that begin with t and come later
        # Ranges that may not follow a token, as a linked list that states share.
        self.barred: dict[int, tuple | None] = dict.fromkeys([START, *alphabet])
        for u, v, w in merges:
            self.barred[w] = self.barred[v]
            self.barred[u] = ((self.number[v], end[v]), self.barred[u])
            end[u] -= count[w]
        self.arcs: dict = {}
        for token in order:
            node = self.arcs
            for byte in self.labels[token]:
                node = node.setdefault(byte, {})
            node[START] = token
        self._tabulate()

    def bounds(self, state: int) -> list[int]:
        """Where the barred token numbers begin and end, in ascending order."""
        ranges, link = [], self.barred[state]
        while link:
            ranges.append(link[0])
            link = link[1]
        found: list[int] = []
        for begin, end in sorted(ranges):
            if found and begin <= found[-1]:
                found[-1] = max(found[-1], end)
            else:
                found += begin, end
        return found

    def _tabulate(self) -> None:
        """The automaton as arrays, to run many words at once."""
        size = max(self.labels) + 1
        self.numbers = np.zeros(size, np.int64)
        self.lengths = np.zeros(size, np.int64)
        for token, number in self.number.items():
            self.numbers[token] = number
            self.lengths[token] = len(self.labels[token])
        # All states' bounds in one ascending array. Each state has an even
        # number of them, so an odd place means barred.
        self.all_bounds = np.array(
            [(state + 1 << STATE_SHIFT) + x for state in sorted(self.barred) for x in self.bounds(state)], np.int64
        )
        # Nodes with arcs come first; only they have a row of next nodes.
        inner, leaves, todo = [], [], [self.arcs]
        while todo:
            node = todo.pop()
            children = [child for byte, child in node.items() if byte != START]
            (inner if children else leaves).append(node)
            todo += children
        place = {id(node): i for i, node in enumerate(inner + leaves)}
        self.inner = len(inner)
        self.token_at = np.array([node.get(START, START) for node in inner + leaves])
        self.next_node = np.zeros((len(inner), 256), np.int32)
        for i, node in enumerate(inner):
            for byte, child in node.items():
                if byte != START:
                    self.next_node[i, byte] = place[id(child)]

    def encode_short_words(self, words: list[bytes]) -> list[bytes]:
        """The ids of words of 1 to SHORT bytes, as bytes, all words at once.

        From left to right, each position gets the one token that ends there.
        """
        order = sorted(range(len(words)), key=lambda i: -len(words[i]))
        lengths = np.array([len(words[i]) for i in order])
        longest = int(lengths[0])
        letters = np.zeros((len(words), longest), np.uint8)
        letters[np.arange(longest) < lengths[:, None]] = np.frombuffer(b"".join(words[i] for i in order), np.uint8)
        reaching = np.searchsorted(-lengths, -np.arange(longest), "left")  # words longer than each position
        ending = np.full((len(words), longest + 1), START, np.int64)
        for start in range(longest):
            rows = np.arange(reaching[start])
            nodes = np.zeros(len(rows), np.int64)
            for at in range(start, longest):
                if rows.size and rows[-1] >= reaching[at]:
                    inside = rows < reaching[at]
                    rows, nodes = rows[inside], nodes[inside]
                nodes = self.next_node[nodes, letters[rows, at]]
                rows, nodes = rows[nodes > 0], nodes[nodes > 0]
                if not rows.size:
                    break
                tokens = self.token_at[nodes]
                arcs = (ending[rows, start] + 1 << STATE_SHIFT) + self.numbers[tokens]
                free = (np.searchsorted(self.all_bounds, arcs, "right") & 1 == 0) & (tokens != START)
                ending[rows[free], at + 1] = tokens[free]
                rows, nodes = rows[nodes < self.inner], nodes[nodes < self.inner]
        # Back from each word's end, filling the ids from the right.
        ids = np.zeros((len(words), longest), "<u4")
        rows, at, column = np.arange(len(words)), lengths.copy(), longest
        counts = np.zeros(len(words), np.int64)
        while rows.size:
            column -= 1
            tokens = ending[rows, at[rows]]
            ids[rows, column] = tokens
            counts[rows] += 1
            at[rows] -= self.lengths[tokens]
            rows = rows[at[rows] > 0]
        flat = ids[np.arange(longest) >= longest - counts[:, None]].tobytes()
        ends = np.cumsum(counts) * 4
        found: list[bytes] = [b""] * len(words)
        for i, begin, end in zip(order, (ends - counts * 4).tolist(), ends.tolist(), strict=True):
            found[i] = flat[begin:end]
        return found

    def encode_long_word(self, word: bytes) -> bytes:
        """The ids of one word of any length, as bytes."""
        ends, tokens, dead = [0], [START], set()
        choices = [self._matches(word, 0)]
        bounds: dict[int, list[int]] = {}
        while ends[-1] < len(word):
            if tokens[-1] not in bounds:
                bounds[tokens[-1]] = self.bounds(tokens[-1])
            while choices[-1]:
                token, end = choices[-1].pop()
                if end not in dead and not bisect_right(bounds[tokens[-1]], self.number[token]) & 1:
                    ends.append(end)
                    tokens.append(token)
                    choices.append(self._matches(word, end))
                    break
            else:
                dead.add(ends.pop())
                tokens.pop()
                choices.pop()
        return np.array(tokens[1:], "<u4").tobytes()

    def _matches(self, word: bytes, start: int) -> list[tuple[int, int]]:
        """Tokens that the word goes on with at ``start`` and their ends, longest last."""
        found, node = [], self.arcs
        for end in range(start, len(word)):
            node = node.get(word[end])
            if node is None:
                break
            if START in node:
                found.append((node[START], end + 1))
        return found

    def encode_many(self, texts: list[str]) -> list[bytes]:
        """The ids of each text, as little-endian 32-bit integers."""
        split = [self._split(text) for text in texts]
        words = {word for row in split for word in row if isinstance(word, str)}
        short = sorted((word for word in words if len(word) <= SHORT // 4), key=len)
        ids: dict[str | int, bytes] = {i: np.array([i], "<u4").tobytes() for i in self.special.values()}
        for start in range(0, len(short), TOGETHER):
            some = short[start : start + TOGETHER]
            ids |= zip(some, self.encode_short_words([word.encode() for word in some]), strict=True)
        ids |= {word: self.encode_long_word(word.encode()) for word in words if len(word) > SHORT // 4}
        return [b"".join([ids[word] for word in row]) for row in split]

    def _split(self, text: str) -> list[str | int]:
        """The words of a text, and the ids of its special tokens."""
        if not self._special or not self._special.search(text):
            return self._words.findall(text)
        found: list[str | int] = []
        for part in self._special.split(text):
            found += [self.special[part]] if part in self.special else self._words.findall(part)
        return found

    def decode(self, ids: list[int]) -> str:
        """The text that the arcs' labels spell; broken characters become U+FFFD."""
        return b"".join(map(self.labels.__getitem__, ids)).decode(errors="replace")


@lru_cache(1)
def worker_encoder(tokenizer_json: str) -> tuple[TokenAutomaton, PieceEncoder]:
    """The automaton and its remembered pieces, made once in each Python worker."""
    automaton = TokenAutomaton(tokenizer_json)
    gc.freeze()  # the tables stay; the collector need not visit them
    return automaton, PieceEncoder(automaton.encode_many)


def token_digests(docs: DataFrame, tokenizer_json: str) -> DataFrame:
    """One row per document: doc_id, n_tokens, and digests of ids and decoded text."""
    spec = docs.sparkSession.sparkContext.broadcast(tokenizer_json)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton, pieces = worker_encoder(spec.value)
        for batch in batches:
            rows = []
            encoded = pieces.text_ids(text.as_py() for text in batch.column(1))
            for doc_id, ids in zip(batch.column(0).to_pylist(), encoded, strict=True):
                decoded = automaton.decode(np.frombuffer(ids, "<u4").tolist())
                rows.append(
                    (doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
                )
            names = ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            types = [pa.int64(), pa.int64(), pa.string(), pa.string()]
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[i] for r in rows], t) for i, t in enumerate(types)], names
            )

    return docs.select("doc_id", text_or_empty().alias("text")).mapInArrow(digests, ROWS)


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, encoded and decoded again."""
    return token_digests(table(spark, data_dir, "documents"), read_tokenizer())
