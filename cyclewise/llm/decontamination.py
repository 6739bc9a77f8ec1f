"""Finding and removing passages of benchmark items in training texts.

The items are normalised to words and put into one generalised suffix automaton.
A document's words stream through it while the length of the longest match that
ends at each word is tracked. Where it reaches the window length, or covers a
whole item that is shorter, those words are hit.

The automaton is sent to every worker. It is built from shards of the items that
hold a bounded number of bytes each, and documents pass one shard after another,
so memory doesn't grow with the benchmark.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StringType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named
from cyclewise.llm.held import held
from cyclewise.workspace import shared_dir

WINDOW = 13
SHARD_BYTES = 4 << 20
# A word is a run of letters a-z, digits and characters beyond ASCII.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or 97 <= b <= 122 or 48 <= b <= 57 else 32 for b in range(256)
)


def words(text: bytes) -> list[bytes]:
    """The words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(NORMAL).split()


class Automaton:
    """Suffix automaton of all items' word sequences.

    State 0 is the empty match. ``next``, ``link`` and ``length`` are the usual
    transitions, suffix links and longest lengths. ``windows[s]`` names the items
    that hold the window ending at a match in state s, if that is long enough;
    ``shorts[s]`` lists (length, items) of whole short items that end there.
    """

    def __init__(self, items: Iterable[tuple[object, bytes]], window: int):
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        self.window = window
        texts = [(key, w) for key, text in items if (w := words(text))]
        for _, item in texts:
            last = 0
            for word in item:
                last = self._extend(last, word)
        states = len(self.next)
        self.windows: list[set | None] = [None] * states
        own: dict[int, dict[int, set]] = {}
        for key, item in texts:
            state = 0
            for n, word in enumerate(item, 1):
                state = self.next[state][word]
                if n >= window:
                    at = self._window_state(state)
                    self.windows[at] = self.windows[at] or set()
                    self.windows[at].add(key)
            if len(item) < window:
                own.setdefault(state, {}).setdefault(len(item), set()).add(key)
        self.shorts: list[list[tuple[int, set]] | None] = [None] * states
        for state in sorted(range(1, states), key=self.length.__getitem__):
            if (above := self.shorts[self.link[state]]) or state in own:
                self.shorts[state] = [*(above or ()), *own.get(state, {}).items()]
            if self.length[state] >= window:
                self.windows[state] = self.windows[self._window_state(state)]

    def _window_state(self, state: int) -> int:
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def _new(self, length: int, link: int, edges: dict) -> int:
        self.next.append(edges)
        self.length.append(length)
        self.link.append(link)
        return len(self.next) - 1

    def _split(self, p: int, word: bytes, q: int) -> int:
        """The state for p's longest string and ``word``, apart from q's longer ones."""
        if self.length[q] == self.length[p] + 1:
            return q
        copy = self._new(self.length[p] + 1, self.link[q], dict(self.next[q]))
        self.link[q] = copy
        while p >= 0 and self.next[p].get(word) == q:
            self.next[p][word] = copy
            p = self.link[p]
        return copy

    def _extend(self, last: int, word: bytes) -> int:
        if (known := self.next[last].get(word)) is not None:
            return self._split(last, word, known)
        new = self._new(self.length[last] + 1, 0, {})
        p = last
        while p >= 0 and word not in self.next[p]:
            self.next[p][word] = new
            p = self.link[p]
        if p >= 0:
            self.link[new] = self._split(p, word, self.next[p][word])
        return new

    def hits(self, text: list[bytes]) -> tuple[list[tuple[int, int]], set]:
        """Word spans of ``text`` that items cover, merged, and the keys of those items."""
        following, link, length, shorts, window = self.next, self.link, self.length, self.shorts, self.window
        root = following[0]
        spans: list[tuple[int, int]] = []
        keys: set = set()
        state = n = 0
        for end, word in enumerate(text, 1):
            to = following[state].get(word)
            if to is None:
                if word not in root:
                    state = n = 0
                    continue
                while to is None:
                    state = link[state]
                    to = following[state].get(word)
                n = length[state]
            state = to
            n += 1
            found = 0
            if n >= window:
                found = window
                keys |= self.windows[state]
            if shorts[state]:
                for size, items in shorts[state]:
                    if size <= n:
                        found = max(found, size)
                        keys |= items
            if found:
                start = end - found
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, end))
        return spans, keys


SPAN = StructType([StructField("start", IntegerType()), StructField("end", IntegerType())])
FOUND = StructType(
    [
        StructField("n_words", LongType()),
        StructField("hits", ArrayType(SPAN)),
        StructField("item_ids", ArrayType(StringType())),
    ]
)


def find_overlaps(
    docs: DataFrame, items: DataFrame, window: int = WINDOW, text: str = "text", shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """``docs`` with ``n_words``, ``hits`` and ``item_ids``.

    ``hits`` are disjoint word spans, ends exclusive, that lie in an occurrence of
    ``window`` consecutive words of an item, or of a whole item of fewer. ``item_ids``
    are the ids of those ``items`` (item_id, text), sorted as strings.

    NULL and empty texts have no words; items without words never occur, nor do
    items with a NULL id. Repeated rows are each answered. Own columns with the three
    names are replaced.
    """
    spark = docs.sparkSession
    items = items.select(F.col("item_id").cast("string").alias("item_id"), F.encode("text", "utf-8").alias("text"))
    items = items.filter("item_id IS NOT NULL AND text IS NOT NULL")
    size = items.agg(F.coalesce(F.sum(F.length("text") + 64), F.lit(0))).first()[0]
    shards = 1 + size // shard_bytes
    joined = docs
    for shard in range(shards):
        own = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(shards)) == shard)
        sent = spark.sparkContext.broadcast(([(r.item_id, bytes(r.text)) for r in own.toLocalIterator()], window))
        found = _pass(sent)(named(text))
        if shard:
            before = F.struct(*(F.col(f.name) for f in FOUND.fields))
            found = _merge(before, found)
            shared_dir(spark)
            joined = append(joined, found, FOUND).checkpoint()
        else:
            joined = append(joined, found, FOUND)
    return joined


def _pass(sent):
    name = uuid.uuid4().hex

    def found(texts: pa.Array) -> pa.Array:
        automaton = held(name, lambda: Automaton(*sent.value))
        out = []
        for value in texts.cast(pa.binary()).to_pylist():
            own = words(value or b"")
            spans, keys = automaton.hits(own)
            hits = [{"start": a, "end": b} for a, b in spans]
            out.append({"n_words": len(own), "hits": hits, "item_ids": sorted(keys)})
        span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
        kind = [("n_words", pa.int64()), ("hits", pa.list_(span)), ("item_ids", pa.list_(pa.string()))]
        return pa.array(out, pa.struct(kind))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, found)

    return find


def _merge(a, b):
    """Findings of two shards as one: all items, and the spans of both without overlap."""

    def add(done, span):
        last = F.element_at(done, -1)
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return (
            F.when(F.size(done) == 0, F.array(span))
            .when(last["end"] >= span["start"], F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined)))
            .otherwise(F.concat(done, F.array(span)))
        )

    spans = F.sort_array(F.concat(a["hits"], b["hits"]))
    return F.struct(
        a["n_words"].alias("n_words"),
        F.aggregate(spans, F.array().cast(ArrayType(SPAN)), add).alias("hits"),
        F.array_sort(F.array_union(a["item_ids"], b["item_ids"])).alias("item_ids"),
    )


def hit_words(hits: Column) -> Column:
    """The number of words in disjoint spans."""
    return F.aggregate(hits, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def contaminated(share: float) -> Column:
    """Whether items cover at least ``share`` of a document's words, and one at least."""
    hit = hit_words(F.col("hits"))
    return (hit > 0) & (hit >= F.col("n_words") * F.lit(str(share)).cast("decimal(9,8)"))


def remove_overlaps(docs: DataFrame, share: float = 0.05, text: str = "text") -> DataFrame:
    """What stays of documents from ``find_overlaps``: those of whose words items cover
    ``share`` or more go as a whole, the others lose the hit words.

    The columns that ``find_overlaps`` added are dropped. What it found is stored first:
    a task that also searched the texts, for the filter and again for the spans, would need
    a Python worker for each of these steps at the same time.
    """
    shared_dir(docs.sparkSession)
    docs = docs.checkpoint()

    @F.arrow_udf(StringType())
    def cut(texts: pa.Array, hits: pa.Array) -> pa.Array:
        return pa.array(map(without_words, texts.to_pylist(), hits.to_pylist()), pa.string())

    kept = docs.filter(~contaminated(share))
    clean = F.when(F.size("hits") == 0, named(text)).otherwise(cut(named(text), F.col("hits")))
    return kept.withColumn(text, clean).drop(*(f.name for f in FOUND.fields))


def without_words(text: str | None, spans: list[dict] | None) -> str | None:
    """``text`` without the words in ``spans`` and what stands between those words."""
    if not text or not spans:
        return text
    data = text.encode()
    plain = data.translate(NORMAL)
    edges, at = [], 0
    for word in plain.split():
        at = plain.index(word, at)
        edges.append((at, at := at + len(word)))
    out, done = [], 0
    for span in spans:
        out.append(data[done : edges[span["start"]][0]])
        done = edges[span["end"] - 1][1]
    return b"".join([*out, data[done:]]).decode()
