"""Byte-pair encoding by dynamic programming over prefixes, and decoding."""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache
from struct import pack

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# Stands for the end-of-word suffix; the byte alphabet has no line feed.
_END = "\n"
_NEVER = float("inf")
# Makes one number of two token ids.
_PAIR = 1 << 32
# Entries per cache; a full cache starts anew, which costs time but changes no result.
_CACHE_ENTRIES = 300_000
# Longer pieces, such as embedded images, rarely repeat and would fill the memory.
_LONGEST_CACHED = 64
_ROWS_AT_ONCE = 500


def byte_alphabet() -> list[str]:
    """The printable character that byte-level vocabularies use for each byte.

    Printable Latin-1 characters stand for themselves, the others for the
    characters from U+0100 on, in order.
    """
    kept = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in kept else next(others)) for b in range(256)]


class _Cache(dict):
    """Computes what is missing and starts anew when full. Long texts are not kept."""

    def __init__(self, compute: Callable):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        value = self.compute(key)
        if isinstance(key, int) or len(key) <= _LONGEST_CACHED:
            if len(self) >= _CACHE_ENTRIES:
                self.clear()
            self[key] = value
        return value


class PrefixEncoder:
    """Exact BPE ids of single words, without running merges.

    The encoding of every prefix of a word ends in one certain token, and what
    stands before that token is the encoding of a shorter prefix. So it is
    enough to keep, for every prefix, that last token: of the vocabulary's
    tokens that end there, found by an Aho-Corasick automaton, it is the one
    that may follow the last token of the prefix before it.
    """

    def __init__(self, model: dict):
        suffix = model.get("end_of_word_suffix") or ""
        marked = lambda t: t[: -len(suffix)] + _END if suffix and t.endswith(suffix) else t
        self.end = _END if suffix else ""
        self.ids = {marked(t): i for t, i in model["vocab"].items()}
        self.alphabet = byte_alphabet()
        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int]] = {}
        self.born: dict[int, float] = {}
        for rank, (left, right) in enumerate(model["merges"]):
            pair = self.ids[marked(left)], self.ids[marked(right)]
            whole = self.ids[marked(left + right)]
            self.rank[pair] = rank
            # A token that its own merges don't reach never shows in an encoding.
            if whole not in self.parts and not self._crossed(*pair, rank):
                self.parts[whole], self.born[whole] = pair, rank
        self.follows = _Cache(lambda pair: not self._crossed(*divmod(pair, _PAIR), _NEVER))
        self.automaton = ahocorasick.Automaton()
        for token, i in self.ids.items():
            if i in self.parts or len(token.removesuffix(_END)) == 1:
                self.automaton.add_word(token, (i, len(token)))
        self.automaton.make_automaton()

    def _crossed(self, left: int, right: int, until: float) -> bool:
        """Whether a merge before ``until`` joins what stands at the two sides of the border between two tokens.

        Goes back in time: of the two pieces at the border, the one made last
        is taken apart, until both are single symbols. Two pieces would merge
        if their pair's rank lies in the time that both were there. Merges run
        by rank and, within a rank, from left to right: of two overlapping
        pairs of one rank, the left one is merged.
        """
        left_gone = right_gone = until
        while True:
            rank, left_born, right_born = self.rank.get((left, right)), self.born.get(left, -1), self.born.get(right, -1)
            if rank is not None and left_born < rank < left_gone and right_born < rank <= right_gone and rank < until:
                return True
            if left_born == right_born == -1:
                return False
            if left_born > right_born:
                left, left_gone = self.parts[left][1], left_born
            else:
                right, right_gone = self.parts[right][0], right_born

    def __call__(self, word: str) -> bytes:
        """The ids of a normalised, non-empty word as little-endian unsigned 32-bit integers."""
        symbols = "".join([self.alphabet[b] for b in word.encode()])
        n = len(symbols)
        last = [-1] * (n + 2)
        back = [0] * (n + 2)
        follows = self.follows
        for at, (token, length) in self.automaton.iter(symbols + self.end):
            at += 1
            if last[at] >= 0 or (at == n and self.end):
                continue
            before = at - length
            if before:
                previous = last[before]
                if previous < 0 or not follows[previous * _PAIR + token]:
                    continue
            last[at], back[at] = token, before
        ids, at = [], n + len(self.end)
        while at:
            ids.append(last[at])
            at = back[at]
        return pack(f"<{len(ids)}I", *reversed(ids))


class TextEncoder:
    """Ids of whole texts: splits them into words as the tokenizer does, and encodes each word once.

    White space always ends a word, so texts are cut at blanks and line feeds
    first, and both these pieces and their words are kept in bounded caches.
    """

    def __init__(self, spec: str, word_encoder: Callable[[dict, Tokenizer], Callable[[str], bytes]]):
        parsed = json.loads(spec)
        self.tokenizer = Tokenizer.from_str(spec)
        steps = parsed["pre_tokenizer"]["pretokenizers"]
        kinds = [s["type"] for s in (*parsed["normalizer"]["normalizers"], *steps)]
        if kinds != ["NFC", "Replace", "Lowercase", "Split", "ByteLevel"] or parsed["model"]["type"] != "BPE":
            raise ValueError("expected a lower-casing BPE tokenizer with split words and a byte alphabet")
        # Over Latin-1 text these classes are all that the pattern's Unicode classes can match. Unlike the
        # tokenizer, Python counts the separators U+001C to U+001F as white space.
        pattern = steps[0]["pattern"]["Regex"].replace(r"[^\s\p{L}\p{N}]", r"(?:[^\s\w]|[_\x1c-\x1f])")
        self.words = re.compile(pattern.replace(r"[\p{L}]", r"[^\W\d_²³¹¼½¾]").replace(r"[\p{N}]", r"[\d²³¹¼½¾]")).findall
        self.added = {t["content"]: np.array([t["id"]], "<u4").tobytes() for t in parsed["added_tokens"]}
        self.added_pattern = re.compile("|".join(f"({re.escape(t)})" for t in self.added) or "(?!)")
        self.bytes = {c: b for b, c in enumerate(byte_alphabet())}
        self.word_ids = _Cache(word_encoder(parsed["model"], self.tokenizer))
        self.piece_ids = _Cache(self._piece)

    def _piece(self, piece: str) -> bytes:
        if self.added_pattern.search(piece):
            parts = [p for p in self.added_pattern.split(piece) if p]
            return b"".join([self.added.get(p) or self._piece(p) for p in parts])
        if piece.isascii() or max(piece) <= "ÿ":
            words = self.words(piece.lower())
        else:
            mapped = self.tokenizer.pre_tokenizer.pre_tokenize_str(self.tokenizer.normalizer.normalize_str(piece))
            words = [bytes([self.bytes[c] for c in word]).decode() for word, _ in mapped]
        return b"".join([self.word_ids[w] for w in words])

    def __call__(self, text: str | None) -> bytes:
        """Ids as little-endian unsigned 32-bit integers; none for a null text."""
        return b"".join(map(self.piece_ids.__getitem__, (text or "").replace("\n", " ").split(" ")))

    def forget(self) -> None:
        """Empties the caches, which an idle worker would otherwise hold."""
        for cache in (self.piece_ids, self.word_ids, getattr(self.word_ids.compute, "follows", {})):
            cache.clear()


@lru_cache(2)
def prefix_text_encoder(spec: str) -> TextEncoder:
    """One encoder per Python worker and tokenizer, kept between tasks."""
    return TextEncoder(spec, lambda model, _: PrefixEncoder(model))


def id_lists(buffers: list[bytes]) -> pa.ListArray:
    """Arrow lists of integers from their little-endian bytes."""
    offsets = np.cumsum([0, *(len(b) // 4 for b in buffers)]).astype(np.int32)
    values = np.frombuffer(b"".join(buffers), "<u4").astype(np.int32, copy=False)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(values))


def _replaced(
    docs: DataFrame,
    source: str,
    results: dict[str, str],
    convert: Callable[[pa.Array], list[pa.Array]],
    done: Callable[[], None] = lambda: None,
) -> DataFrame:
    """``docs`` with the columns ``results`` (name: type) computed from ``source`` and in its place; ``done`` ends each task."""
    kept = [c for c in docs.columns if c not in (source, *results)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, _ROWS_AT_ONCE):
                batch = whole.slice(start, _ROWS_AT_ONCE)
                columns = [batch.column(c) for c in kept] + convert(batch.column(source))
                yield pa.RecordBatch.from_arrays(columns, names=[*kept, *results])
        done()
        pa.default_memory_pool().release_unused()

    schema = docs.select(*kept).withColumns({name: F.lit(None).cast(kind) for name, kind in results.items()}).schema
    return docs.select(*kept, source).mapInArrow(run, schema)


def _encoded(texts: pa.Array, spec: str) -> pa.ListArray:
    encoder = prefix_text_encoder(spec)
    return id_lists([encoder(t.as_py()) for t in texts])


def encode_texts(docs: DataFrame, spec: str, text_col: str = "text", ids_col: str = "ids") -> DataFrame:
    """``docs`` with ``ids`` in place of the text: the ids that the tokenizer ``spec`` (its JSON) gives each whole text.

    No special tokens are added; those spelled out in a text keep their ids.
    Null and empty texts have no ids. Rows never meet, so repeated rows are
    encoded alike, and other columns pass through.
    """
    forget = lambda: prefix_text_encoder(spec).forget()
    return _replaced(docs, text_col, {ids_col: "array<int>"}, lambda texts: [_encoded(texts, spec)], forget)


@lru_cache(2)
def _token_strings(spec: str) -> pa.Array:
    parsed = json.loads(spec)
    if parsed["decoder"] is not None:
        raise ValueError("expected a tokenizer without a decoder, which joins tokens by blanks")
    tokens = {i: t for t, i in parsed["model"]["vocab"].items()} | {t["id"]: t["content"] for t in parsed["added_tokens"]}
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.string())


def _decoded(lists: pa.Array, spec: str) -> pa.Array:
    lists = pc.fill_null(lists, [])
    offsets = pc.subtract(lists.offsets, lists.offsets[0])
    return pc.binary_join(pa.ListArray.from_arrays(offsets, _token_strings(spec).take(lists.flatten())), " ")


def decode_ids(docs: DataFrame, spec: str, ids_col: str = "ids", text_col: str = "decoded") -> DataFrame:
    """``docs`` with ``decoded`` in place of the ids: each list's tokens joined as the tokenizer joins them.

    Special tokens are kept. Null and empty lists give an empty text.
    """
    return _replaced(docs, ids_col, {text_col: "string"}, lambda lists: [_decoded(lists, spec)])


def encode_and_decode(docs: DataFrame, spec: str, text_col: str = "text") -> DataFrame:
    """``docs`` with ``ids`` and ``decoded`` in place of the text, in one pass; see the two functions above."""

    def convert(texts: pa.Array) -> list[pa.Array]:
        ids = _encoded(texts, spec)
        return [ids, _decoded(ids, spec)]

    return _replaced(docs, text_col, {"ids": "array<int>", "decoded": "string"}, convert)
