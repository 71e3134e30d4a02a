"""Byte-pair encoding and decoding with a given vocabulary.

Merging a word pair by pair is slow, so a word's tokens are guessed and
checked: the longest vocabulary entry at each place is taken, and the guess
is right exactly if no two neighbours would have merged across their border
before they were complete. One vectorised pass tests all borders of all new
words of a batch; only words that fail are merged step by step. Known words
are kept in a bounded cache.

The vocabulary is a ``tokenizers`` file of a BPE model with word ends: text
is composed (NFC), lower-cased and cut into contractions, letter runs, single
digits and runs of other characters; white space is dropped.
"""

from __future__ import annotations

import heapq
import json
import os
import re
import unicodedata
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.llm.storage import map_batches
from stationflow.session import table_path

VOCABULARY_FILE = "word_bpe_49k.json"
#: Words kept in a worker's cache, and the longest one it keeps.
CACHED_WORDS, CACHED_LENGTH = 150_000, 48
#: Symbols of a word from which merging it alone beats merging it beside others.
LONG_WORD = 200
#: What Unicode calls white space.
_SPACE = "".join(map(chr, [*range(9, 14), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000]))
_CONTRACTION = "'s|'t|'re|'ve|'m|'ll|'d"
_WORD = regex.compile(rf"\p{{L}}+|\p{{N}}|{_CONTRACTION}|[^{_SPACE}\p{{L}}\p{{N}}]+")
# The same for lower-case text up to U+00FF, where the letters and numbers are few.
_LETTER, _NUMBER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-\xff", "0-9\xb2\xb3\xb9\xbc-\xbe"
_LATIN_WORD = re.compile(rf"[{_LETTER}]+|[{_NUMBER}]|{_CONTRACTION}|[^{_SPACE}{_LETTER}{_NUMBER}]+")
_NEVER = np.int64(1) << 40


def _byte_symbols() -> list[str]:
    """The printable character that stands for each byte in the vocabulary: itself, or one from U+0100 on."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return [chr(b) if b in shown else chr(next(hidden)) for b in range(256)]


class Vocabulary:
    """Tokens and merges of one vocabulary file, with the encoder."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        model = file["model"]
        self.end = model["end_of_word_suffix"]
        self.ids: dict[str, int] = model["vocab"]
        self.special = {t["content"]: t["id"] for t in file["added_tokens"]}
        self._special = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None
        merges = [tuple(m) if isinstance(m, list) else tuple(m.split(" ")) for m in model["merges"]]
        a, b, whole = (np.array([self.ids[x] for x in xs], np.int64) for xs in zip(*((x, y, x + y) for x, y in merges), strict=True))
        n = max(self.ids.values()) + 1
        self._size, rank = n, np.arange(len(merges))
        self.merge = {(int(x), int(y)): (r, int(w)) for r, (x, y, w) in enumerate(zip(a, b, whole, strict=True))}
        order = np.argsort(a * n + b)
        self._pairs, self._pair_rank, self._whole = (a * n + b)[order], rank[order], whole
        # Rank of the merge that makes a token (-1: a single symbol), and its two parts.
        self._made, self._left, self._right = np.full(n, -1), np.arange(n), np.arange(n)
        self._made[whole], self._left[whole], self._right[whole] = rank, a, b
        # A token can be guessed if its own text is merged into it.
        good = self._separate(a, b, rank)
        usable = np.ones(n, bool)
        for w, x, y, ok in zip(whole, a, b, good, strict=True):
            usable[w] = ok and usable[x] and usable[y]
        self._build_tree([(t, i) for t, i in self.ids.items() if usable[i]])
        self._cache: dict[str, bytes] = {}

    def _build_tree(self, tokens: list[tuple[str, int]]) -> None:
        """A prefix tree of the tokens over symbols: byte values, plus 256 for a word's last one."""
        byte = {c: b for b, c in enumerate(_byte_symbols())}
        nodes, accepted = {}, [-1]
        self._symbol = np.zeros(512, np.int64)
        for token, i in tokens:
            last = token.endswith(self.end) and token != self.end
            codes = [byte[c] for c in (token.removesuffix(self.end) if last else token)]
            codes[-1] += 256 * last
            node = 0
            for code in codes:
                node = nodes.setdefault(node * 512 + code, len(accepted))
                if node == len(accepted):
                    accepted.append(-1)
            accepted[node] = i
            if len(codes) == 1:
                self._symbol[codes[0]] = i
        self._edges, self._child = np.array(sorted(nodes), np.int64), np.array([nodes[k] for k in sorted(nodes)], np.int64)
        self._accepted = np.array(accepted, np.int64)

    def _separate(self, a: np.ndarray, b: np.ndarray, limit: np.ndarray | None = None) -> np.ndarray:
        """Whether no merge joins the end of token a to the start of token b before ``limit``, a rank.

        Goes back through both tokens' merges from the last one. A merge
        across the border is due if it ranks before the merge just undone;
        at the same rank, the one further left comes first.
        """
        a, b = a.copy(), b.copy()
        limit = np.full(len(a), _NEVER) if limit is None else limit.copy()
        fine, open_ = np.ones(len(a), bool), np.arange(len(a))
        while len(open_):
            x, y = a[open_], b[open_]
            key = x * self._size + y
            at = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            due = (self._pairs[at] == key) & (self._pair_rank[at] < limit[open_])
            fine[open_[due]] = False
            made_x, made_y = self._made[x], self._made[y]
            undo_left = made_x > made_y
            limit[open_] = np.where(undo_left, made_x, made_y + 1)
            a[open_] = np.where(undo_left, self._right[x], x)
            b[open_] = np.where(undo_left, y, self._left[y])
            open_ = open_[~due & (np.maximum(made_x, made_y) >= 0)]
        return fine

    def _longest(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """The longest token at each place where one begins, reading every word from the left; -1 elsewhere.

        All words go down the tree together, one symbol at a time. Each single
        symbol is a token, so every way down finds one.
        """
        out = np.full(len(codes), -1)
        begin, at, last = starts, starts, ends
        node, best, end = (np.zeros_like(starts) for _ in range(3))
        while len(begin):
            key = node * 512 + codes[np.minimum(at, len(codes) - 1)]
            k = np.minimum(np.searchsorted(self._edges, key), len(self._edges) - 1)
            down = (at < last) & (self._edges[k] == key)
            node, at = np.where(down, self._child[k], 0), at + down
            better = down & (self._accepted[node] >= 0)
            best, end = np.where(better, self._accepted[node], best), np.where(better, at, end)
            out[begin[~down]] = best[~down]
            begin, at = np.where(down, begin, end), np.where(down, at, end)
            begin, at, last, node, best, end = (x[begin < last] for x in (begin, at, last, node, best, end))
        return out

    def _merge_together(self, ids: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Merge all words' pairs of lowest rank at once, again and again; returns tokens and their words."""
        done = []
        while len(ids):
            key = np.where(word[1:] == word[:-1], ids[:-1] * self._size + ids[1:], -1)
            k = np.minimum(np.searchsorted(self._pairs, key), len(self._pairs) - 1)
            rank = np.append(np.where(self._pairs[k] == key, self._pair_rank[k], _NEVER), _NEVER)
            first = np.flatnonzero(np.append(True, word[1:] != word[:-1]))
            least = np.repeat(np.minimum.reduceat(rank, first), np.diff(np.append(first, len(word))))
            if (over := least == _NEVER).any():
                done.append((ids[over], word[over]))
                ids, word, rank, least = (x[~over] for x in (ids, word, rank, least))
            here = rank == least
            # Of pairs that overlap, as in a run of one symbol, every other one merges.
            place = np.arange(len(here))
            run = place - np.maximum.accumulate(np.where(here, -1, place))
            here &= run % 2 == 1
            ids[here] = self._whole[rank[here]]
            keep = ~np.append(False, here[:-1])[: len(here)]
            ids, word = ids[keep], word[keep]
        ids, word = (np.concatenate(x) for x in zip(*done, strict=True))
        order = np.argsort(word, kind="stable")
        return ids[order], word[order]

    def merged(self, ids: list[int]) -> list[int]:
        """Merge a word's symbols, the pair of lowest rank and then furthest left first, until none is left."""
        ids = list(ids)
        after, before = list(range(1, len(ids) + 1)), list(range(-1, len(ids) - 1))
        heap = [(m[0], i, m[1], x, y) for i, (x, y) in enumerate(zip(ids, ids[1:], strict=False)) if (m := self.merge.get((x, y)))]
        heapq.heapify(heap)
        while heap:
            _, i, whole, x, y = heapq.heappop(heap)
            j = after[i]
            if ids[i] != x or j >= len(ids) or ids[j] != y:
                continue
            ids[i], ids[j], after[i] = whole, -1, after[j]
            if after[i] < len(ids):
                before[after[i]] = i
                if m := self.merge.get((whole, ids[after[i]])):
                    heapq.heappush(heap, (m[0], i, m[1], whole, ids[after[i]]))
            if before[i] >= 0 and (m := self.merge.get((ids[before[i]], whole))):
                heapq.heappush(heap, (m[0], before[i], m[1], ids[before[i]], whole))
        return [x for x in ids if x >= 0]

    def encode_words(self, words: list[str]) -> list[bytes]:
        """Token ids of each word, packed as little-endian unsigned 32-bit integers."""
        if not words:
            return []
        raw = [w.encode() for w in words]
        sizes = np.fromiter(map(len, raw), np.int64, len(raw))
        starts = np.cumsum(sizes) - sizes
        codes = np.frombuffer(b"".join(raw), np.uint8).astype(np.int64)
        codes[starts + sizes - 1] += 256
        word = np.repeat(np.arange(len(words)), sizes)
        tokens = self._longest(codes, starts, starts + sizes)
        place = np.flatnonzero(tokens >= 0)
        tokens, owner = tokens[place], word[place]
        inner = np.flatnonzero(owner[1:] == owner[:-1])
        wrong = np.zeros(len(words), bool)
        wrong[owner[inner[~self._separate(tokens[inner], tokens[inner + 1])]]] = True
        alone = wrong & (sizes > LONG_WORD)
        parts = [(tokens[~wrong[owner]], owner[~wrong[owner]])]
        if (together := (wrong & ~alone)[word]).any():
            parts.append(self._merge_together(self._symbol[codes[together]], word[together]))
        for k in np.flatnonzero(alone):
            ids = np.array(self.merged(self._symbol[codes[starts[k] : starts[k] + sizes[k]]].tolist()))
            parts.append((ids, np.full(len(ids), k)))
        tokens, owner = (np.concatenate(x) for x in zip(*parts, strict=True))
        packed = tokens[np.argsort(owner, kind="stable")].astype("<u4").tobytes()
        ends = (4 * np.cumsum(np.bincount(owner, minlength=len(words)))).tolist()
        return [packed[i:j] for i, j in zip([0, *ends], ends, strict=False)]

    def _words(self, text: str) -> list[str]:
        # Lower case goes character by character: a final sigma is like any other.
        if text.isascii() or max(text) <= "\xff":
            return _LATIN_WORD.findall(text.lower())
        return _WORD.findall(unicodedata.normalize("NFC", text).replace("\u03a3", "\u03c3").lower())

    def encode(self, texts: list[str | None]) -> list[bytes]:
        """Token ids of each text, packed as little-endian unsigned 32-bit integers."""
        known, cut = self._cache, []
        for text in texts:
            pieces = self._special.split(text or "") if self._special else [text or ""]
            cut.append([w for p in pieces for w in ([p] if p in self.special else self._words(p) if p else [])] if len(pieces) > 1 else self._words(text) if text else [])
        if len(known) > CACHED_WORDS:
            known.clear()
        new = list(set().union(*cut) - known.keys() - self.special.keys())
        known.update(zip(new, self.encode_words(new), strict=True))
        known.update((t, np.array([i], "<u4").tobytes()) for t, i in self.special.items())
        out = [b"".join(map(known.__getitem__, words)) for words in cut]
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out


class Decoder:
    """The text of each token. Far smaller than a :class:`Vocabulary`, which only encoding needs."""

    def __init__(self, content: bytes):
        file = json.loads(content)
        self.tokens = {i: t for t, i in file["model"]["vocab"].items()} | {t["id"]: t["content"] for t in file["added_tokens"]}

    def decode(self, packed: bytes) -> str:
        """The tokens' texts, with a space between each two."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def _vocabulary(content: bytes) -> Vocabulary:
    return Vocabulary(content)


@lru_cache(maxsize=2)
def _decoder(content: bytes) -> Decoder:
    return Decoder(content)


def _read(path: str | None) -> bytes:
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY_FILE), "rb") as file:
        return file.read()


def encode(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text: ``doc_id`` and ``ids``, packed as little-endian unsigned 32-bit integers.

    ``vocabulary`` is a file's path on the driver, by default the word
    vocabulary in the folder that TOKENIZER_DIR names. A null text counts as
    empty and has no ids; special tokens written in a text get their own ids.
    One row per input row; other columns are not read.
    """
    content = docs.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = _vocabulary(content.value).encode(batch.column(1).to_pylist())
        return pa.RecordBatch.from_arrays([batch.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return map_batches(docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")), step, "doc_id long, ids binary")


def decode(encoded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``encoded`` (``doc_id``, ``ids`` as :func:`encode` packs them) with the decoded ``text``."""
    content = encoded.sparkSession.sparkContext.broadcast(_read(vocabulary))

    def step(batch: pa.RecordBatch) -> pa.RecordBatch:
        texts = [_decoder(content.value).decode(ids) for ids in batch.column(1).to_pylist()]
        return pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], ["doc_id", "ids", "text"])

    return map_batches(encoded.select("doc_id", "ids"), step, "doc_id long, ids binary, text string")


def document_tokens(spark: SparkSession, tables: str, vocabulary: str | None = None) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the text decoded from them."""
    found = decode(encode(spark.read.parquet(table_path(tables, "documents")), vocabulary=vocabulary), vocabulary)
    return found.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("decoded_sha256"),
    )
