"""Byte-pair encoding and decoding of whole texts with a public vocabulary file.

The encoder reads the vocabulary, merges and special tokens of a ``.json`` file
for the tokenizers library whose words end in a suffix and whose white space
is dropped (NFC, lower case, byte-level symbols). A word's symbols lie in a
contiguous array of part boundaries beside the ranks of adjacent parts; the
lowest rank is merged by deleting its boundary and refreshing the two ranks next
to it. White space always ends a word, so each distinct run of other characters
is encoded once per worker and looked up afterwards.
"""

from __future__ import annotations

import heapq
import json
import re
import unicodedata
from array import array
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named
from cyclewise.llm.held import Recent, held

NO_RANK = 1 << 60
SHORT_WORD = 256
# Twice as many are known at most.
KNOWN_TEXTS = 1 << 17
# Added to the code of a byte that ends a word.
ENDING = 0x100
WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
# str.split() also cuts at these four separators, which are ordinary characters here.
SEPARATORS = re.compile("[\x1c-\x1f]")
WHITE = re.compile(r"[^\S\x1c-\x1f]+")


def byte_symbols() -> list[str]:
    """The printable character that stands for each byte: itself where it is
    printable Latin-1, otherwise the next free one from U+0100 on."""
    own = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    free = iter(range(0x100, 0x200))
    return [chr(b if b in own else next(free)) for b in range(256)]


def part_reader(suffix: str) -> Callable[[str], str]:
    """Turns a vocabulary token into the form in which words are merged here: one
    character per byte, and a character of its own for a byte that ends a word."""
    codes = {ord(symbol): b for b, symbol in enumerate(byte_symbols())}

    def read(token: str) -> str:
        if suffix and token.endswith(suffix) and len(token) > len(suffix):
            text = token[: -len(suffix)].translate(codes)
            return text[:-1] + chr(ENDING + ord(text[-1]))
        return token.translate(codes)

    return read


class Bpe:
    """Encoder and decoder for one vocabulary file."""

    def __init__(self, path: str):
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model = spec["model"]
        self.tokens = {i: t for t, i in model["vocab"].items()}
        inner = part_reader(model["end_of_word_suffix"] or "")
        self.parts = {inner(t): i for t, i in model["vocab"].items()}
        merges = (m.split(" ") if isinstance(m, str) else m for m in model["merges"])
        self.ranks = {(inner(a), inner(b)): r for r, (a, b) in enumerate(merges)}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.tokens.update({i: t for t, i in self.special.items()})
        cuts = sorted(map(re.escape, self.special), key=len, reverse=True)
        self.cut = re.compile(f"({'|'.join(cuts)})") if cuts else None
        self.words = regex.compile(WORDS)
        # Merging a word takes much longer than cutting a run into words.
        self.merged = Recent(lambda word: array("I", self.merge(word)).tobytes(), KNOWN_TEXTS, SHORT_WORD)
        self.runs = Recent(self._run, KNOWN_TEXTS // 2, SHORT_WORD)

    def encode(self, text: str) -> array:
        """Token ids of ``text``, without added begin or end tokens."""
        runs = WHITE.split(text) if SEPARATORS.search(text) else text.split()
        ids = array("I")
        ids.frombytes(b"".join(map(self.runs.__getitem__, runs)))
        return ids

    def decode(self, ids: Iterable[int]) -> str:
        """The tokens of ``ids`` in order, special ones included, joined by a space."""
        return " ".join(map(self.tokens.__getitem__, ids))

    def _run(self, run: str) -> bytes:
        out: list[bytes] = []
        for part in self.cut.split(run) if self.cut else [run]:
            if part in self.special:
                out.append(array("I", [self.special[part]]).tobytes())
                continue
            # Lower case is taken character by character, so no sigma is final.
            plain = unicodedata.normalize("NFC", part).replace("Σ", "σ").lower()
            out.extend(map(self.merged.__getitem__, self.words.findall(plain)))
        return b"".join(out)

    def merge(self, word: str) -> tuple[int, ...]:
        """Ids of one word: adjacent parts are joined in order of rank, leftmost first."""
        data = word.encode("utf-8", "surrogatepass")
        text = data[:-1].decode("latin-1") + chr(ENDING + data[-1])
        parts = self._short(text) if len(text) <= SHORT_WORD else self._long(text)
        return tuple(map(self.parts.__getitem__, parts))

    def _short(self, text: str) -> list[str]:
        rank = self.ranks.get
        bounds = list(range(len(text) + 1))
        ranks = [rank((a, b), NO_RANK) for a, b in zip(text, text[1:])]
        while ranks and (least := min(ranks)) < NO_RANK:
            k = ranks.index(least)
            del bounds[k + 1], ranks[k]
            start, end = bounds[k], bounds[k + 1]
            joined = text[start:end]
            if k < len(ranks):
                ranks[k] = rank((joined, text[end : bounds[k + 2]]), NO_RANK)
            if k:
                ranks[k - 1] = rank((text[bounds[k - 1] : start], joined), NO_RANK)
        return [text[a:b] for a, b in zip(bounds, bounds[1:])]

    def _long(self, text: str) -> list[str]:
        """As ``_short``, with a heap of ranks, for words too long to scan again and again."""
        parts: list[str | None] = list(text)
        after = [*range(1, len(parts)), -1]
        before = [*range(-1, len(parts) - 1)]
        heap = []

        def offer(a: int) -> None:
            b = after[a] if a >= 0 else -1
            if b >= 0 and (r := self.ranks.get((parts[a], parts[b]))) is not None:
                heapq.heappush(heap, (r, a, parts[a], parts[b]))

        for k in range(len(parts)):
            offer(k)
        while heap:
            _, a, left, right = heapq.heappop(heap)
            b = after[a]
            if parts[a] != left or b < 0 or parts[b] != right:
                continue
            parts[a], parts[b] = left + right, None
            after[a] = after[b]
            if after[b] >= 0:
                before[after[b]] = a
            offer(before[a])
            offer(a)
        return [p for p in parts if p is not None]


def codec(path: str) -> Bpe:
    """The encoder for a vocabulary file, made once per Python process."""
    return held(("bpe", path), lambda: Bpe(path))


ENCODED = StructType([StructField("token_ids", BinaryType()), StructField("decoded", StringType())])


def encode_documents(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``token_ids``, the ids of the whole text packed as little-endian
    unsigned 32-bit integers, and ``decoded``, the text that these ids decode to.

    Every row keeps its place, repeated rows included. NULL and empty texts have no
    tokens and decode to an empty text. Own columns of these two names are replaced.
    """

    def encoded(texts: pa.Array) -> pa.Array:
        bpe = codec(path)
        ids = [bpe.encode(t) for t in texts.fill_null("").to_pylist()]
        packed = pa.array((i.tobytes() for i in ids), pa.binary())
        return pa.StructArray.from_arrays([packed, pa.array(map(bpe.decode, ids), pa.string())], ["token_ids", "decoded"])

    @F.arrow_udf(ENCODED)
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, encoded)

    return append(docs, encode(named(text)), ENCODED)
