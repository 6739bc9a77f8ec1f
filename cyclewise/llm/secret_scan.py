"""Incremental scan of all versions of texts for secrets.

Every version is addressed by the SHA-256 of its content. A ledger records which
rule versions have scanned which content and what they found, so a run scans only
what is new: content not seen before, or known content under a changed rule. The
findings then go back to every path and version with that content. All of it is
SQL functions inside Spark's JVM.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cyclewise.llm.columns import append, named


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters.

    Raise ``version`` with any change, so that known content is scanned again.
    """

    kind: str
    pattern: str
    group: int = 0
    least: int = 1
    version: int = 1

    @property
    def name(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)

SPANS = "array<struct<start: int, order: int, kind: string, end: int>>"


#: Long arrays are worked on in parts of this many elements. Adding to an array copies it, so
#: the time for one long array would grow with the square of its length.
PART = 256


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of ``value``, which is worked out once."""
    return F.transform(F.array(value), body)[0]


def _parts(items: Column) -> Column:
    """``items`` as an array of arrays of up to ``PART`` elements."""
    count = F.ceil(F.size(items) / PART).cast("int")
    return F.transform(F.sequence(F.lit(1), F.greatest(count, F.lit(1))), lambda k: F.slice(items, (k - 1) * PART + 1, F.lit(PART)))


def rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of the leftmost non-overlapping matches of ``rule``, in code points.

    Matches and the gaps between them alternate, so their lengths add up to offsets.
    """
    pattern = F.lit(rule.pattern)
    whole, part = F.regexp_extract_all(text, pattern, F.lit(0)), F.regexp_extract_all(text, pattern, F.lit(rule.group))
    pieces = F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), whole.alias("whole"), part.alias("part"))

    def add(found: Column, piece: Column) -> Column:
        start = found["at"] + F.length(piece["gap"])
        end = start + F.coalesce(F.length(piece["whole"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), F.lit(rule.kind).alias("kind"), end.alias("end"))
        # The gap after the last match has no match beside it.
        kept = F.when(F.length(piece["part"]) >= rule.least, F.array(span)).otherwise(F.array().cast(SPANS))
        return F.struct(end.alias("at"), F.concat(found["spans"], kept).alias("spans"))

    none = F.array().cast(SPANS)

    def add_part(found: Column, part: Column) -> Column:
        start = F.struct(found["at"].alias("at"), none.alias("spans"))
        return F.aggregate(part, start, add, lambda own: F.struct(own["at"].alias("at"), F.concat(found["spans"], own["spans"]).alias("spans")))

    start = F.struct(F.lit(0).alias("at"), none.alias("spans"))
    found = F.aggregate(_let(pieces, _parts), start, add_part)["spans"]
    return F.when(text.rlike(rule.pattern), found).otherwise(none)


def scan_unseen(versions: DataFrame, ledger: DataFrame | None = None, rules=RULES, text: str = "text") -> DataFrame:
    """New ledger rows (blob, rule, spans): one for each content of ``versions`` and each
    rule version of which ``ledger`` has no row yet. Append them to the stored ledger.

    NULL texts count as empty ones.
    """
    content = F.coalesce(named(text), F.lit(""))
    blobs = versions.select(F.sha2(content, 256).alias("blob"), content.alias("text")).dropDuplicates(["blob"])
    names = F.array(*(F.lit(r.name) for r in rules))
    if ledger is None:
        blobs = blobs.withColumn("open", names)
    else:
        seen = ledger.groupBy("blob").agg(F.collect_set("rule").alias("seen"))
        none = F.array().cast("array<string>")
        blobs = (
            blobs.join(seen, "blob", "left")
            .withColumn("open", F.array_except(names, F.coalesce("seen", none)))
            .filter(F.size("open") > 0)
        )
    scans = F.array(
        *(
            F.when(
                F.array_contains("open", r.name),
                F.struct(F.lit(r.name).alias("rule"), rule_spans(F.col("text"), r, k).alias("spans")),
            )
            for k, r in enumerate(rules)
        )
    )
    return blobs.select("blob", F.explode(scans).alias("scan")).filter("scan IS NOT NULL").select("blob", "scan.*")


def findings_by_path(versions: DataFrame, ledger: DataFrame, rules=RULES, text: str = "text") -> DataFrame:
    """``versions`` with ``spans``, all that the ledger holds of each row's content under
    ``rules``, by start, then in the order of the rules.

    All rows stay, repeated ones included; an own column named spans is replaced.
    """
    blob, own = (f"_{uuid.uuid4().hex}" for _ in range(2))
    found = (
        ledger.filter(F.col("rule").isin([r.name for r in rules]) & (F.size("spans") > 0))
        .groupBy(F.col("blob").alias(blob))
        .agg(F.sort_array(F.flatten(F.collect_list("spans"))).alias(own))
    )
    joined = versions.withColumn(blob, F.sha2(F.coalesce(named(text), F.lit("")), 256)).join(found, blob, "left")
    result = F.struct(F.coalesce(own, F.array().cast(SPANS)).alias("spans"))
    return append(joined.drop(blob), result, joined.select(result.alias("r")).schema["r"].dataType).drop(own)


def redact(text: Column, spans: Column, mark: str = "[secret]") -> Column:
    """``text`` with every span replaced by ``mark``; overlapping spans are one."""

    def cut_part(done: Column, part: Column) -> Column:
        """Append what ``part`` covers; only that piece of the text is searched for its spans."""
        end = F.greatest(done["at"], F.coalesce(F.array_max(F.transform(part, lambda s: s["end"])), F.lit(0)))

        def cut_piece(piece: Column) -> Column:
            def cut(own: Column, span: Column) -> Column:
                gap = F.substr(piece, own["at"] - done["at"] + 1, F.greatest(span["start"] - own["at"], F.lit(0)))
                fresh = span["start"] >= own["at"]
                return F.struct(
                    F.greatest(own["at"], span["end"]).alias("at"),
                    F.when(fresh, F.concat(own["out"], gap, F.lit(mark))).otherwise(own["out"]).alias("out"),
                )

            start = F.struct(done["at"].alias("at"), F.lit("").alias("out"))
            return F.aggregate(part, start, cut, lambda own: F.struct(own["at"].alias("at"), F.concat(done["out"], own["out"]).alias("out")))

        return _let(F.substr(text, done["at"] + 1, end - done["at"]), cut_piece)

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    return F.when(F.size(spans) == 0, text).otherwise(
        F.aggregate(_parts(spans), start, cut_part, lambda d: F.concat(d["out"], F.substr(text, d["at"] + 1)))
    )
