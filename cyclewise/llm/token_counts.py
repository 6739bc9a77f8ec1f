"""Token counts of whole texts with the tokenizers and sentencepiece libraries.

A text is cut at safe boundaries, across which no token of these vocabularies
lies: before white space that follows another character, and for tokenizers also
between a letter or digit and the stop after it. Equal pieces are
encoded once per worker, in library batches of about equal numbers of bytes, and
only lengths come back to Spark. So a very long text costs no more memory than
its distinct pieces.
"""

from __future__ import annotations

import functools
import os
import re
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named

BATCH_BYTES = 1 << 20
KNOWN_PIECES = 1 << 19
LONGEST_KNOWN = 256
# The separators U+001C to U+001F are ordinary characters for the tokenizers.
PIECES = re.compile(
    r"[^\S\x1c-\x1f]*[^\W_İ]++(?=[.,;:!?])|[^\S\x1c-\x1f]*[\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z"
)
SPACED = re.compile(r"(?<=[^ ])(?= )")


def batches(pieces: Iterable[str], limit: int = BATCH_BYTES) -> Iterator[list[str]]:
    """``pieces`` in order, in lists of up to ``limit`` bytes; a longer piece stands alone."""
    batch: list[str] = []
    size = 0
    for piece in pieces:
        n = len(piece.encode("utf-8", "surrogatepass"))
        if batch and size + n > limit:
            yield batch
            batch, size = [], 0
        batch.append(piece)
        size += n
    if batch:
        yield batch


class Counter:
    """Counts tokens with one vocabulary file: ``.json`` or ``.model``."""

    def __init__(self, path: str):
        self.known: dict[str, int] = {}
        self.lengths: Callable[[list[str]], list[int]]
        if path.endswith(".json"):
            os.environ["TOKENIZERS_PARALLELISM"] = "false"
            from tokenizers import Tokenizer

            library = Tokenizer.from_file(path)
            library.no_truncation()
            library.no_padding()
            self.pieces = PIECES.findall
            self.lengths = lambda batch: list(map(len, library.encode_batch(batch, add_special_tokens=False)))
        elif path.endswith(".model"):
            import sentencepiece

            library = sentencepiece.SentencePieceProcessor(model_file=path)
            self.pieces = self._spaced
            self.lengths = lambda batch: list(map(len, library.encode(batch, num_threads=1)))
        else:
            raise ValueError(f"not a .json or .model vocabulary: {path}")

    @staticmethod
    def _spaced(text: str) -> list[str]:
        """Pieces without the space before each, which this library puts there itself."""
        first, *rest = SPACED.split(text)
        return [first, *(p[1:] for p in rest)]

    def count(self, texts: list[str]) -> list[int]:
        """The number of tokens of each text."""
        if len(self.known) > KNOWN_PIECES:
            self.known.clear()
        cut = [self.pieces(t) if t else [] for t in texts]
        new = {p for pieces in cut for p in pieces}.difference(self.known)
        once: dict[str, int] = {}
        for batch in batches(new):
            for piece, n in zip(batch, self.lengths(batch)):
                (self.known if len(piece) <= LONGEST_KNOWN else once)[piece] = n
        if once:
            return [sum(once.get(p) or self.known.get(p, 0) for p in pieces) for pieces in cut]
        return [sum(map(self.known.__getitem__, pieces)) for pieces in cut]


@functools.lru_cache(maxsize=4)
def counter(path: str) -> Counter:
    """One counter per vocabulary file and Python process."""
    return Counter(path)


COUNTED = StructType([StructField("n_bytes", LongType()), StructField("n_tokens", LongType())])


def count_tokens(docs: DataFrame, path: str, text: str = "text") -> DataFrame:
    """``docs`` with ``n_bytes``, the UTF-8 length of each whole text, and ``n_tokens``.

    Begin, end and added special tokens are not counted; special strings inside a
    text are handled as the library does by default. NULL and empty texts have 0
    of both. Own columns of these two names are replaced.
    """

    @F.arrow_udf(LongType())
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, lambda t: pa.array(counter(path).count(t.fill_null("").to_pylist()), pa.int64()), 1024)

    size = F.coalesce(F.octet_length(named(text)), F.lit(0)).cast("long")
    return append(docs, F.struct(size.alias("n_bytes"), count(named(text)).alias("n_tokens")), COUNTED)
