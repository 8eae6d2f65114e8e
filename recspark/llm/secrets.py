"""Secret scans over every version of every file, each distinct content scanned once per rule version.

Contents are addressed by their SHA-256. A ledger table remembers which rule
versions have seen which contents and what they found. A scan looks only at
pairs of content and rule version that the ledger lacks, appends them to it,
and joins the findings back to every path and version holding the content.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SPANS = "array<struct<start:int,end:int>>"
_LEDGER = f"blob binary, rule string, spans {_SPANS}"


@dataclass(frozen=True)
class Rule:
    """A pattern whose ``group`` must match at least ``least`` characters.

    Matches are taken leftmost first without overlaps, and those that are too
    short are dropped afterwards. A changed rule needs a new ``version``.
    """

    kind: str
    version: int
    pattern: str
    group: int
    least: int

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


RULES = (
    Rule(
        "assign",
        1,
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    Rule("access", 1, r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", 1, r"[0-9a-f]{24,}", 0, 24),
)


def find_spans(text: Column, rule: Rule) -> Column:
    """Start and end (exclusive), in code points, of the rule's matches in a text.

    The pieces between matches and the matches themselves add up to the text,
    so their lengths give the positions.
    """
    gaps = F.transform(F.split(text, rule.pattern, -1), F.char_length)
    found = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), F.char_length)
    tested = F.transform(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group)), F.char_length)

    def step(state: Column, match: Column) -> Column:
        start = state["at"] + match["gap"]
        end = start + match["length"]
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        spans = F.when(match["tested"] >= rule.least, F.concat(state["spans"], span)).otherwise(state["spans"])
        return F.struct(end.alias("at"), spans.alias("spans"))

    matches = F.arrays_zip(gaps.alias("gap"), found.alias("length"), tested.alias("tested"))
    inside = F.filter(matches, lambda m: m["length"].isNotNull())
    start = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    spans = F.aggregate(inside, start, step, lambda state: state["spans"])
    return F.when(text.rlike(rule.pattern), spans).otherwise(F.array().cast(_SPANS))


def scan_new(versions: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Scan what the ledger lacks of ``versions`` (``blob``, ``text``) and return the ledger's findings.

    A run that is lost half-way leaves at most rows that the next run writes
    again; equal rows count once.
    """
    spark = versions.sparkSession
    spark.createDataFrame([], _LEDGER).write.mode("append").parquet(ledger)
    known = spark.read.schema(_LEDGER).parquet(ledger)
    keys = F.array(*[F.lit(r.key) for r in rules])
    seen = known.groupBy("blob").agg(F.collect_set("rule").alias("_seen"))
    missing = F.array_except(keys, F.coalesce(F.col("_seen"), F.array().cast("array<string>")))
    unseen = (
        versions.join(seen, "blob", "left")
        .withColumn("_missing", missing)
        .where(F.size("_missing") > 0)
        .groupBy("blob")
        .agg(F.first("text").alias("text"), F.first("_missing").alias("_missing"))
    )
    scans = F.array(
        *[
            F.struct(
                F.lit(r.key).alias("rule"),
                F.when(F.array_contains("_missing", r.key), find_spans(F.col("text"), r)).alias("spans"),
            )
            for r in rules
        ]
    )
    unseen.select("blob", F.inline(scans)).where(F.col("spans").isNotNull()).write.mode("append").parquet(ledger)
    return (
        spark.read.schema(_LEDGER)
        .parquet(ledger)
        .where(F.col("rule").isin([r.key for r in rules]))
        .groupBy("blob", "rule")
        .agg(F.first("spans").alias("spans"))
    )


def scan_documents(documents: DataFrame, ledger: str, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Secrets of every document version: ``doc_id``, ``blob`` and ``found``.

    ``found`` lists (``start``, ``place``, ``end``, ``kind``) in text order, where
    ``place`` is the rule's place in ``rules``. A null text counts as empty.
    Repeated rows and several versions of one ``doc_id`` each keep their row.
    Other columns are not read. An empty table gives an empty result.
    """
    content = F.coalesce(F.col("text"), F.lit(""))
    blob = F.unhex(F.sha2(content.cast("binary"), 256))
    findings = scan_new(documents.select(blob.alias("blob"), content.alias("text")), ledger, rules)
    place = F.create_map(*[F.lit(x) for i, r in enumerate(rules) for x in (r.key, i)])
    kind = F.split_part(F.col("rule"), F.lit("@"), F.lit(1))
    spans = F.transform(
        "spans",
        lambda s: F.struct(
            s["start"].alias("start"), place[F.col("rule")].alias("place"), s["end"].alias("end"), kind.alias("kind")
        ),
    )
    per_blob = (
        findings.where(F.size("spans") > 0)
        .groupBy("blob")
        .agg(F.array_sort(F.flatten(F.collect_list(spans))).alias("found"))
    )
    none = F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")
    return (
        documents.select("doc_id", blob.alias("blob"))
        .join(per_blob, "blob", "left")
        .select("doc_id", "blob", F.coalesce("found", none).alias("found"))
    )
