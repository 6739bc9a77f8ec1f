"""Spelling variants: words that differ from a much more frequent word by one letter.

Two words one edit apart share most of their bigrams. Each word is indexed by a prefix of
its rarest bigrams, and of those, two that don't overlap are its pivots: one edit destroys
at most one of them. So of two near words, the one whose prefix ends on a more common
bigram holds an intact pivot of the other in its prefix. The edit lies on one side of the
pivot, so the other side is equal as well, which fixes the pivot's position from that end.
Words meet where a pivot and that side equal a prefix bigram and its side. They are compared in full if the sets of all their bigrams are close enough.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import accumulate, chain
from math import inf

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StringType, StructField, StructType

from cyclewise.llm.columns import in_slices, named
from cyclewise.workspace import shared_dir

# 26 letters without and 64 with marks make at most 90 * 90 bigrams.
LETTERS = "a-zÀ-ÿ"
EDITS = 1
PREFIX = 2 * EDITS + 1


WORD = StructType([StructField("word", StringType()), StructField("n", LongType())])


def words_in(docs: DataFrame) -> DataFrame:
    """``docs`` with a row for each different word of ``text``: ``word``, a longest run of
    letters with A-Z lower-cased, and ``n``, how often the text has it.

    A text without letters gives no row, as does NULL. Own columns of these names are replaced.
    """
    letters = re.compile(f"[A-Z{LETTERS}]+")

    def counted(texts: pa.Array) -> pa.Array:
        # Bytes lower-case A-Z only.
        lowered = (text.encode().lower().decode() for text in texts.fill_null("").to_pylist())
        found = [Counter(letters.findall(text)) for text in lowered]
        ends = pa.array([0, *accumulate(map(len, found))], pa.int32())
        words, n = pa.array(chain(*found), pa.string()), pa.array(chain(*(c.values() for c in found)), pa.int64())
        return pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays([words, n], ["word", "n"]))

    @F.arrow_udf(ArrayType(WORD))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return in_slices(batches, counted)

    own = [named(c) for c in docs.columns if c.lower() not in ("word", "n")]
    return docs.select(*own, F.inline(count(named("text"))))


def pivots(grams: list[str], counts: dict[str, int]) -> tuple[list[int], tuple[int, ...]]:
    """Positions of a word's prefix bigrams, and of the rarest disjoint ones among them.

    The prefix holds the rarest bigrams by ``counts``, with all repeats of the last one.
    ``rarest[k]`` is the least total count of ``k`` disjoint bigrams so far.
    """
    order = [(counts[g], g) for g in grams]
    last = sorted(order)[PREFIX - 1]
    none = (inf, ())
    before = rarest = [(0, ()), *[none] * (EDITS + 1)]
    for at, gram in enumerate(order):
        if gram <= last:
            taken = [(total + gram[0], (*chosen, at)) for total, chosen in before[:-1]]
            before, rarest = rarest, [rarest[0], *map(min, rarest[1:], taken)]
        else:
            before = rarest
    return [at for at, gram in enumerate(order) if gram <= last], rarest[-1][1]


def _signatures(words: DataFrame, counts: dict[str, int]) -> DataFrame:
    """Each word's prefix bigrams with their positions, and whether they are pivots.

    ``bits`` has a bit for each bigram; one edit changes four bits at most.
    """

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found, bits = [], []
            for word in batch.column("word").to_pylist():
                grams = [word[at : at + 2] for at in range(len(word) - 1)]
                prefix, chosen = pivots(grams, counts)
                bits.append(sum(1 << bit for bit in {(31 * ord(a) + ord(b)) % 63 for a, b in grams}))
                found.append([{"gram": grams[at], "at": at, "pivot": at in chosen} for at in prefix])
            kind = pa.list_(pa.struct([("gram", pa.string()), ("at", pa.int32()), ("pivot", pa.bool_())]))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(bits, pa.int64()), pa.array(found, kind)], ["word", "n", "bits", "signature"]
            )

    signed = words.mapInArrow(sign, "word string, n long, bits long, signature array<struct<gram: string, at: int, pivot: boolean>>")
    return signed.select("word", "n", "bits", F.length("word").alias("size"), F.inline("signature")).drop("gram")


def near_words(words: DataFrame) -> DataFrame:
    """(word, n, near, near_n): all pairs of ``words`` (word, n) that differ by exactly one
    inserted, deleted or replaced letter, in both directions.

    Words must differ, have four letters at least and hold no others than ``LETTERS``.
    """
    shared_dir(words.sparkSession)
    grams = F.transform(F.sequence(F.lit(1), F.length("word") - 1), lambda at: F.substring("word", at, F.lit(2)))
    # At most 8,100 rows, see LETTERS.
    counts = dict(words.select(F.explode(grams).alias("gram")).groupBy("gram").count().collect())
    signed = _signatures(words, counts).checkpoint()
    sides = F.array(
        F.struct(F.lit(0).alias("side"), F.substring("word", F.lit(1), F.col("at") + 2).alias("part")),
        F.struct(F.lit(1).alias("side"), F.substring("word", F.col("at") + 1, F.col("size")).alias("part")),
    )
    parts = signed.select("word", "n", "bits", "size", "pivot", F.inline(sides))
    place = F.xxhash64("side", "part", "size").alias("place")
    sizes = F.explode(F.array(*(F.col("size") + change for change in range(-EDITS, EDITS + 1)))).alias("size")
    probes = parts.filter("pivot").select("word", "n", "bits", "side", "part", sizes).select("word", "n", "bits", place)
    index = parts.select(place, F.col("word").alias("near"), F.col("n").alias("near_n"), F.col("bits").alias("near_bits"))
    alike = F.bit_count(F.col("bits").bitwiseXOR(F.col("near_bits"))) <= 4 * EDITS
    found = probes.join(index, "place").filter(alike & (F.levenshtein("word", "near", EDITS) == 1))
    names = ("word", "n", "near", "near_n")
    ways = F.array(*(F.struct(*(F.col(c).alias(name) for c, name in zip(way, names))) for way in (names, names[2:] + names[:2])))
    return found.select(F.inline(ways)).distinct()


def _roots(links: DataFrame) -> DataFrame:
    """(word, root): where following ``links`` (word, form) ends. Every round doubles the
    steps taken, and counts at least double with each step, so a few rounds do."""
    state = links.select("word", F.col("form").alias("root"), F.lit(True).alias("moved")).checkpoint()
    while state.filter("moved").limit(1).count():
        onward = state.select(F.col("word").alias("root"), F.col("root").alias("next"))
        state = state.join(onward, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        ).checkpoint()
    return state.drop("moved")


def group_variants(words: DataFrame, *, least_length: int = 5, least_count: int = 3, ratio: float = 2.0) -> DataFrame:
    """(word, form, root, n, n_near, form_n) for each different word.

    ``words`` has rows of ``word`` and ``n``, its occurrences, as ``words_in`` returns them.
    Words of fewer than ``least_length`` letters (four at least) or ``least_count``
    occurrences are left out, as are NULL and those with other characters than letters.
    ``n`` sums up occurrences. ``form`` is the most frequent word one edit away, the first in
    code-point order on ties, if it occurs ``ratio`` times as often (more than once); else
    NULL. ``root`` is where following forms ends, the word itself if it has none.
    """
    if least_length < PREFIX + 1 or ratio <= 1:
        raise ValueError("words need four letters, and forms must be more frequent than their variants")
    shared_dir(words.sparkSession)
    word = named("word")
    counted = words.select(word.alias("word"), named("n").alias("n")).groupBy("word").agg(F.sum("n").alias("n"))
    # Asking for the count first keeps Spark from testing each word before it is counted.
    fit = (F.length("word") >= least_length) & word.rlike(f"^[{LETTERS}]+$")
    counted = counted.filter(F.when(F.col("n") >= least_count, fit)).checkpoint()
    best = F.min(F.struct((-F.col("near_n")).alias("fewer"), "near"))
    near = near_words(counted).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    clear = -F.col("best.fewer") >= F.col("n") * ratio
    formed = counted.join(near, "word", "left").select(
        "word",
        "n",
        F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(clear, F.col("best.near")).alias("form"),
        F.when(clear, -F.col("best.fewer")).alias("form_n"),
    ).checkpoint()
    roots = _roots(formed.filter("form IS NOT NULL"))
    return formed.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
