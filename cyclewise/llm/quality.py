"""Quality of documents by language models of trusted and of objectionable text.

The models are character n-grams within words, smoothed by interpolated modified
Kneser-Ney. N-grams of all labelled text are counted in Spark, sharded by n-gram;
continuation counts, discounts and back-off weights come from joins of those counts.
A document is rejected for its perplexity under the model of trusted text in its
language, or for its aversion: how much likelier its words are in text labelled as
toxic. Both limits come from documents of the same language which the models didn't learn
from: a quantile of trusted ones for perplexity, and for aversion the value that best
tells toxic from trusted ones.
"""

from __future__ import annotations

import math
import uuid
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import chain

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructField, StructType

from cyclewise.llm.columns import append, in_slices, named, numbered
from cyclewise.llm.held import Recent, held, let_go
from cyclewise.operators.joins import lookup_join
from cyclewise.workspace import shared_dir

ORDER = 4
PERPLEXITY_QUANTILE, AVERSION_QUANTILE = 0.99, 0.98
# However few toxic texts there are to set a limit, this share of trusted ones lies within it.
TRUSTED_WITHIN = 0.95
MODEL_GRAMS = 1_000_000
HELD_GRAMS = 1 << 17
KNOWN_WORDS = 1 << 16
UNSEEN_GRAMS = 1 << 13
LONGEST_KNOWN = 64
BEGIN, END = "\x02", "\x03"
TRUSTED, TOXIC = "trusted", "toxic"


def grams(word: str, order: int) -> list[str]:
    """A word's character n-grams, one for each character and one for its end."""
    text = BEGIN * (order - 1) + word + END
    return [text[k : k + order] for k in range(len(word) + 1)]


def count_grams(texts: DataFrame, order: int) -> DataFrame:
    """(lang, side, gram, n) over all of ``texts`` (text, lang, side)."""
    schema = pa.schema([("lang", pa.string()), ("side", pa.string()), ("gram", pa.string()), ("n", pa.int64())])

    def taken(found: dict[tuple, Counter]) -> Iterator[pa.RecordBatch]:
        for (lang, side), own in found.items():
            columns = [pa.array(own, pa.string()), pa.array(own.values(), pa.int64())]
            yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(own)), pa.repeat(side, len(own)), *columns], schema=schema)
        found.clear()

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        let_go()
        words: dict[tuple, Counter] = defaultdict(Counter)
        found: dict[tuple, Counter] = defaultdict(Counter)

        def add_up() -> None:
            for model, own in words.items():
                counts = found[model]
                for word, n in own.items():
                    for gram in grams(word, order):
                        counts[gram] += n
            words.clear()

        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                for text, lang, side in zip(*(c.to_pylist() for c in batch.slice(at, 256).columns)):
                    words[lang, side].update(text.split())
                if sum(map(len, words.values())) > HELD_GRAMS:
                    add_up()
                if sum(map(len, found.values())) > HELD_GRAMS:
                    yield from taken(found)
        add_up()
        yield from taken(found)

    counted = texts.select("text", "lang", "side").mapInArrow(count, "lang string, side string, gram string, n long")
    return counted.groupBy("lang", "side", "gram").agg(F.sum("n").alias("n"))


def kneser_ney(counts: DataFrame, order: int) -> DataFrame:
    """(lang, side, gram, alpha, gamma) for n-grams of all lengths up to ``order``.

    ``alpha`` is a gram's discounted share of its context, and ``gamma``, where the gram is
    itself a context, the weight of what follows its shorter form.
    """
    model = ["lang", "side"]
    levels = [counts.withColumn("length", F.lit(order))]
    for length in range(order - 1, 0, -1):
        shorter = F.substr("gram", F.lit(2)).alias("gram")
        # Below the longest grams, what counts is in how many contexts a gram was seen.
        seen = levels[-1].groupBy(*model, shorter).agg(F.count(F.lit(1)).alias("n"))
        levels.append(seen.withColumn("length", F.lit(length)))
    every = levels[0]
    for level in levels[1:]:
        every = every.unionByName(level)
    every = every.checkpoint()

    ones, twos, threes, fours = (F.greatest(F.count_if(F.col("n") == k), F.lit(1)).cast("double") for k in (1, 2, 3, 4))
    pace = ones / (ones + 2 * twos)
    # A discount lies above zero and takes less than the whole count.
    discounts = every.groupBy(*model, "length").agg(
        F.least(F.greatest(1 - 2 * pace * twos / ones, F.lit(0.1)), F.lit(0.95)).alias("d1"),
        F.least(F.greatest(2 - 3 * pace * threes / twos, F.lit(0.1)), F.lit(1.9)).alias("d2"),
        F.least(F.greatest(3 - 4 * pace * fours / threes, F.lit(0.1)), F.lit(2.85)).alias("d3"),
    )
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    context = F.substr("gram", F.lit(1), F.length("gram") - 1)
    cut_down = lookup_join(every, discounts, [*model, "length"], "inner").select(
        *model, "gram", "n", context.alias("context"), cut.alias("cut")
    )
    contexts = cut_down.groupBy(*model, "context").agg(F.sum("n").alias("total"), F.sum("cut").alias("cut_off"))
    alphas = cut_down.join(contexts, [*model, "context"]).select(
        *model, "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("alpha")
    )
    gammas = contexts.select(*model, F.col("context").alias("gram"), (F.col("cut_off") / F.col("total")).alias("gamma"))
    return alphas.join(gammas, [*model, "gram"], "full")


class GramModel:
    """Surprise of words under one smoothed model."""

    def __init__(self, order: int):
        self.order = order
        self.alpha: dict[str, float] = {}
        self.gamma: dict[str, float] = {}
        self.surprises: dict[str, float] = {}

    def ready(self) -> None:
        """Work out what the grams that were seen in full surprise by, once."""
        # Below single characters lies an even share for each one seen, and one more.
        self.even = 1 / (1 + sum(len(g) == 1 for g in self.alpha))
        self.surprises = {g: -math.log(self.chance(g)) for g in self.alpha if len(g) == self.order}
        self.alpha = {g: a for g, a in self.alpha.items() if len(g) < self.order}
        self.most = len(self.surprises) + UNSEEN_GRAMS

    def chance(self, gram: str) -> float:
        """The probability of a gram's last character after the others."""
        if not gram:
            return self.even
        return self.alpha.get(gram, 0.0) + self.gamma.get(gram[:-1], 1.0) * self.chance(gram[1:])

    def surprise(self, word: list[str]) -> float:
        """Minus the natural logarithm of the probability of a word, given as its grams."""
        known = self.surprises.get
        return sum([known(g) or self._unseen(g) for g in word])

    def _unseen(self, gram: str) -> float:
        surprise = -math.log(self.chance(gram))
        if len(self.surprises) < self.most:
            self.surprises[gram] = surprise
        return surprise


class Judge:
    """Perplexity and aversion of texts in one language."""

    def __init__(self, trusted: GramModel, toxic: GramModel | None):
        self.trusted, self.toxic = trusted, toxic
        self.known = Recent(self._word, KNOWN_WORDS // 2, LONGEST_KNOWN)

    def _word(self, word: str) -> complex:
        own = grams(word, self.trusted.order)
        surprise = self.trusted.surprise(own)
        # Only words that are clearly likelier in toxic text count.
        excess = max(0.0, surprise - self.toxic.surprise(own) - 1) if self.toxic else 0.0
        return complex(surprise, excess)

    def score(self, words: list[str]) -> tuple[float, float]:
        total = sum(map(self.known.__getitem__, words))
        characters = sum(map(len, words)) + len(words)
        return math.exp(total.real / characters), total.imag / len(words)


class Judges:
    """A judge for each language that has trusted text."""

    def __init__(self, rows: pa.Table, order: int):
        models: dict[tuple, GramModel] = defaultdict(lambda: GramModel(order))
        batches = (zip(*(c.to_pylist() for c in batch.columns)) for batch in rows.to_batches(max_chunksize=1 << 16))
        for lang, side, gram, alpha, gamma in chain.from_iterable(batches):
            model = models[lang, side]
            if alpha is not None:
                model.alpha[gram] = alpha
            if gamma is not None:
                model.gamma[gram] = gamma
        for model in models.values():
            model.ready()
        self.by_language = {
            lang: Judge(model, models.get((lang, TOXIC))) for (lang, side), model in [*models.items()] if side == TRUSTED
        }

    def score(self, text: str | None, lang: str | None) -> tuple[str | None, float | None, float | None]:
        """The language whose model was used, perplexity and aversion."""
        words = (text or "").split()
        if not words or not self.by_language:
            return None, None, None
        if lang in self.by_language:
            return lang, *self.by_language[lang].score(words)
        return min(((name, *judge.score(words)) for name, judge in self.by_language.items()), key=lambda s: s[1:])


SCORED = StructType(
    [StructField("model", StringType()), StructField("perplexity", DoubleType()), StructField("aversion", DoubleType())]
)
JUDGED = StructType([*SCORED.fields, StructField("kept", BooleanType())])


def _scorer(rows, order: int):
    name = uuid.uuid4().hex

    def scored(texts: pa.Array, langs: pa.Array) -> pa.Array:
        judges = held(name, lambda: Judges(rows.value, order))
        found = [judges.score(*pair) for pair in zip(texts.to_pylist(), langs.to_pylist())]
        columns = list(zip(*found)) or [(), (), ()]
        kinds = (pa.string(), pa.float64(), pa.float64())
        return pa.StructArray.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], SCORED.names)

    @F.arrow_udf(SCORED)
    def score(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        return in_slices(batches, scored)

    return score


def _word_counts(texts: DataFrame, row: str) -> DataFrame:
    """(row, lang, word, times) for the different words of each text."""
    schema = pa.schema([("row", pa.int64()), ("lang", pa.string()), ("word", pa.string()), ("times", pa.int64())])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 64):
                for key, text, lang in zip(*(c.to_pylist() for c in batch.slice(at, 64).columns)):
                    own = Counter((text or "").split())
                    columns = [pa.array(own, pa.string()), pa.array(own.values(), pa.int64())]
                    same = [pa.repeat(pa.scalar(v, t), len(own)) for v, t in ((key, pa.int64()), (lang, pa.string()))]
                    yield pa.RecordBatch.from_arrays([*same, *columns], schema=schema)

    return texts.select(row, "text", "lang").mapInArrow(count, "row long, lang string, word string, times long")


def _spread_join(rows: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """``rows`` joined to ``table``, whose column ``uses`` says how many rows have each key.

    Fewer than a thousand keys can each have over a thousandth of the rows. Those are
    broadcast, so no task gets all rows of a common one.
    """
    total = table.agg(F.sum("uses")).first()[0] or 0
    common = F.col("uses") * 1000 > total
    often, seldom = (table.filter(c).drop("uses") for c in (common, ~common))
    return rows.join(F.broadcast(often), on).unionByName(rows.join(seldom, on))


def _gram_surprises(wanted: DataFrame, model: DataFrame, order: int) -> DataFrame:
    """``wanted`` (lang, gram, uses) with ``trusted`` and ``toxic``, what each gram surprises
    by under the two models of its language; NULL without such a model."""
    key = ["lang", "side", "gram"]
    single = F.count_if((F.length("gram") == 1) & F.col("alpha").isNotNull())
    even = model.groupBy("lang", "side").agg((1 / (1 + single)).alias("chance")).checkpoint()
    chances = even.withColumn("gram", F.lit(""))
    context = F.substr("gram", F.lit(1), F.length("gram") - 1)
    alphas = model.filter("alpha IS NOT NULL").select(*key, "alpha")
    gammas = model.filter("gamma IS NOT NULL").select("lang", "side", F.col("gram").alias("context"), "gamma")
    for length in range(1, order + 1):
        grams_of = wanted.select("lang", F.substr("gram", F.lit(order - length + 1)).alias("gram")).distinct()
        level = grams_of.join(F.broadcast(even.select("lang", "side")), "lang")
        level = level.withColumn("context", context).withColumn("shorter", F.substr("gram", F.lit(2)))
        below = chances.select("lang", "side", F.col("gram").alias("shorter"), F.col("chance").alias("below"))
        level = level.join(alphas, key, "left").join(gammas, ["lang", "side", "context"], "left")
        level = level.join(below, ["lang", "side", "shorter"])
        chance = F.coalesce("alpha", F.lit(0.0)) + F.coalesce("gamma", F.lit(1.0)) * F.col("below")
        chances = level.select(*key, chance.alias("chance")).checkpoint()
    sides = [F.max(F.when(F.col("side") == s, -F.log("chance"))).alias(s) for s in (TRUSTED, TOXIC)]
    return wanted.join(chances.groupBy("lang", "gram").agg(*sides), ["lang", "gram"])


def scores_by_join(texts: DataFrame, model: DataFrame, order: int, row: str) -> DataFrame:
    """(row, model, perplexity, aversion) for each text that has words, as ``Judges`` finds them.

    Words and n-grams are joined to the table of the models, so neither has to fit into
    memory. ``texts`` has a stored unique number in ``row``.
    """
    languages = [r.lang for r in model.filter(F.col("side") == TRUSTED).select("lang").distinct().collect()]
    every = F.array(*map(F.lit, languages)).cast("array<string>")
    judged_by = F.when(F.col("lang").isin(languages), F.array("lang")).otherwise(every)
    words = _word_counts(texts, row).withColumn("lang", F.explode(judged_by))
    known = words.groupBy("lang", "word").agg(F.count(F.lit(1)).alias("uses")).checkpoint()

    whole = F.concat(F.lit(BEGIN * (order - 1)), "word", F.lit(END))
    parts = F.transform(F.sequence(F.lit(1), F.length("word") + 1), lambda k: F.substr(whole, k, F.lit(order)))
    spelled = known.select("lang", "word", F.explode(parts).alias("gram"))
    wanted = spelled.groupBy("lang", "gram").agg(F.count(F.lit(1)).alias("uses")).checkpoint()
    surprises = _gram_surprises(wanted, model, order).checkpoint()
    sums = _spread_join(spelled, surprises, ["lang", "gram"]).groupBy("lang", "word")
    sums = sums.agg(F.sum(TRUSTED).alias(TRUSTED), F.sum(TOXIC).alias(TOXIC))
    excess = F.greatest(F.coalesce(F.col(TRUSTED) - F.col(TOXIC) - 1, F.lit(0.0)), F.lit(0.0))
    found = known.join(sums.withColumn("excess", excess), ["lang", "word"]).checkpoint()

    n = F.col("times")
    scored = _spread_join(words, found, ["lang", "word"]).groupBy("row", "lang").agg(
        F.exp(F.sum(n * F.col(TRUSTED)) / F.sum(n * (F.length("word") + 1))).alias("perplexity"),
        (F.sum(n * F.col("excess")) / F.sum(n)).alias("aversion"),
    )
    best = scored.groupBy("row").agg(F.min(F.struct("perplexity", "aversion", "lang")).alias("s"))
    return best.select(F.col("row").alias(row), F.col("s.lang").alias("model"), "s.perplexity", "s.aversion")


def judge(
    docs: DataFrame,
    labels: DataFrame,
    order: int = ORDER,
    perplexity_quantile: float = PERPLEXITY_QUANTILE,
    aversion_quantile: float = AVERSION_QUANTILE,
    most_grams: int = MODEL_GRAMS,
    held_half: int = 1,
) -> DataFrame:
    """``docs`` (doc_id, text, lang, ...) with ``model``, ``perplexity``, ``aversion`` and ``kept``.

    ``labels`` (doc_id, quality, toxic) marks trusted documents, of quality 1 and not toxic,
    and toxic ones. ``model`` is the language whose models judged the text: its own, or
    the one with the lowest perplexity if that is NULL or has no trusted text. Texts that
    are NULL or without words, and all texts if none are trusted, have NULL there and are
    kept. Repeated rows are each judged; own columns with the four names are replaced.

    The half of the labelled texts that ``held_half`` (0 or 1) names sets the limits, each text
    counted once; the models learn from the other. ``aversion_quantile`` of the trusted
    texts is the limit of languages without toxic texts in that half.

    Models of up to about ``most_grams`` n-grams are sent to the workers. Larger ones stay
    a table that the words of the documents are joined to; the scores are the same.
    """
    spark = docs.sparkSession
    shared_dir(spark)
    marks = labels.filter("doc_id IS NOT NULL").groupBy("doc_id").agg(F.min("quality").alias("q"), F.max("toxic").alias("t"))
    side = F.when(F.col("t") == 1, TOXIC).when(F.col("q") == 1, TRUSTED)
    marks = marks.select("doc_id", side.alias("side")).filter("side IS NOT NULL")
    known = lookup_join(docs.select("doc_id", "text", "lang"), marks, "doc_id", "inner")
    known = known.filter("text IS NOT NULL AND lang IS NOT NULL")
    # Equal texts are all learned from, or all held out.
    held_out = F.pmod(F.xxhash64("text"), F.lit(2)) == held_half
    counts = count_grams(known.filter(~held_out), order).checkpoint()
    model = kneser_ney(counts, order).select("lang", "side", "gram", "alpha", "gamma")
    scores = f"_{uuid.uuid4().hex}"
    if counts.count() * 2 <= most_grams:
        score = _scorer(spark.sparkContext.broadcast(model.toArrow()), order)

        def scored(texts: DataFrame) -> tuple[DataFrame, Column]:
            return texts, score(named("text"), named("lang"))

    else:
        model = model.checkpoint()

        def scored(texts: DataFrame) -> tuple[DataFrame, Column]:
            row = f"{scores}_row"
            texts = numbered(texts, row)
            found = scores_by_join(texts, model, order, row).select(row, F.struct(*SCORED.names).alias(scores))
            return texts.join(found, row, "left").drop(row), F.col(scores)

    held, found = scored(known.filter(held_out))
    limits = _limits(held.select("side", F.xxhash64("text").alias("text"), found.alias("s")), perplexity_quantile, aversion_quantile)
    judged, found = scored(docs)
    kept = ~(_above(found, "perplexity", limits) | _above(found, "aversion", limits))
    result = F.struct(*(found[f.name].alias(f.name) for f in SCORED.fields), kept.alias("kept"))
    return append(judged, result, JUDGED).drop(scores)


def _limits(held: DataFrame, perplexity_quantile: float, aversion_quantile: float) -> list[dict]:
    """``model`` and its limits of ``perplexity`` and ``aversion``, from held-out (side, text, s)."""
    texts = held.select("side", "text", "s.*").dropDuplicates(["side", "text", "model"])
    perplexity, aversion = (F.when(F.col("side") == TRUSTED, F.col(c)) for c in ("perplexity", "aversion"))
    steps = [k / 1000 for k in range(1001)]
    found = texts.groupBy("model").agg(
        F.percentile_approx(perplexity, perplexity_quantile, 10_000).alias("perplexity"),
        F.percentile_approx(aversion, aversion_quantile, 10_000).alias("aversion"),
        F.percentile_approx(aversion, steps, 10_000).alias("trusted"),
        F.percentile_approx(F.when(F.col("side") == TOXIC, F.col("aversion")), steps, 10_000).alias("toxic"),
    )
    limits = [row.asDict() for row in found.collect()]  # one row for each language
    for row in limits:
        if row["trusted"] and row["toxic"]:
            row["aversion"] = dividing_value(row["trusted"], row["toxic"])
    return limits


def dividing_value(trusted: list[float], toxic: list[float]) -> float:
    """The value that the largest share of ``toxic`` and the smallest share of ``trusted``
    exceed; at least ``TRUSTED_WITHIN`` of ``trusted`` don't. Both are in order."""
    least = trusted[math.ceil(TRUSTED_WITHIN * len(trusted)) - 1]
    options = sorted({v for v in chain(trusted, toxic) if v >= least})
    return max(options, key=lambda v: bisect_right(trusted, v) / len(trusted) - bisect_right(toxic, v) / len(toxic))


def _above(found: Column, name: str, limits: list[dict]) -> Column:
    """Whether a score exceeds the limit of its language; never without a score or a limit.

    Sums in another order differ in their last digits, which don't count.
    """
    limit = F.lit(None).cast("double")
    for row in limits:
        if row["model"] is not None and row[name] is not None:
            limit = F.when(found["model"] == row["model"], F.lit(row[name] * (1 + 1e-9))).otherwise(limit)
    return F.coalesce(found[name] > limit, F.lit(False))
