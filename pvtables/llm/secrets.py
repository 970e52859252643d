"""Secrets in every version of every document, found by an incremental ledger.

Versions are addressed by the hash of their content.  A ledger table remembers
which contents were scanned with which version of which rule; only the pairs it
lacks are scanned, once per distinct content.  The findings are then joined back
to every path and version that holds the content.  All of it is built from
DataFrame functions.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pvtables.llm.saved import saved
from pvtables.session import work_dir


@dataclass(frozen=True)
class Rule:
    """A kind of secret: Java regular expression, and a condition on a match.

    Matches are taken leftmost and without overlap; then those that fail the
    condition are dropped.  The condition is the least length of a group, 0
    being the whole match.  Raise ``version`` when a rule changes.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1
    version: int = 1

    @property
    def key(self) -> str:
        return f"{self.kind}@{self.version}"


ASSIGN = r"""(?i:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?)([A-Za-z0-9+/_.=-]+)"""
RULES = (
    Rule("assign", ASSIGN, group=2, min_length=6),
    # Runs are maximal, so a length in the pattern finds the same as one checked afterwards.
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]{0,32}PRIVATE KEY-----"),
)
# What the ledger keeps: each finding with the rule and version that made it.
FINDINGS = "array<struct<start:int,end:int,rule:string>>"
LEDGER = f"blob string, rules array<string>, findings {FINDINGS}"
SPANS = "array<struct<start:int,rank:int,kind:string,end:int>>"


def find_spans(text: Column, rule: Rule) -> Column:
    """Array of spans of one rule in code points, end exclusive.

    The pieces between the matches give the positions: each match starts after
    all earlier pieces and matches.
    """
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    pieces = F.split(text, rule.pattern, -1)
    parts = F.arrays_zip(F.transform(pieces, F.length).alias("gap"), F.transform(matches, F.length).alias("size"), matches.alias("match"))
    found = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().cast(FINDINGS).alias("spans")),
        lambda done, part: F.struct(
            (done["at"] + part["gap"] + F.coalesce(part["size"], F.lit(0))).alias("at"),
            F.when(
                _holds(part["match"], rule),
                F.concat(done["spans"], F.array(_span(done["at"] + part["gap"], part["size"], rule))),
            ).otherwise(done["spans"]).alias("spans"),
        ),
        lambda done: done["spans"],
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(F.array().cast(FINDINGS))


def _holds(match: Column, rule: Rule) -> Column:
    part = F.regexp_extract(match, rule.pattern, rule.group) if rule.group else match
    return match.isNotNull() & (F.length(part) >= rule.min_length)


def _span(start: Column, size: Column, rule: Rule) -> Column:
    return F.struct(start.alias("start"), (start + size).alias("end"), F.lit(rule.key).alias("rule"))


def scan_new(versions: DataFrame, ledger: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Ledger rows for the contents and rules that ``ledger`` lacks.

    ``versions`` has ``blob`` (the content's address) and ``text``.
    """
    wanted = F.array(*(F.lit(r.key) for r in rules))
    seen = ledger.select("blob", F.explode("rules").alias("rule")).groupBy("blob").agg(F.collect_set("rule").alias("seen"))
    blobs = versions.groupBy("blob").agg(F.first("text").alias("text"))
    unseen = blobs.join(seen, "blob", "left").select(
        "blob", "text", F.array_except(wanted, F.coalesce("seen", F.array().cast("array<string>"))).alias("rules")
    ).where(F.size("rules") > 0)
    spans = [
        F.when(F.array_contains("rules", r.key), find_spans(F.col("text"), r)).otherwise(F.array().cast(FINDINGS))
        for r in rules
    ]
    return unseen.select("blob", "rules", F.concat(*spans).alias("findings"))


def scan_versions(docs: DataFrame, ledger_path: str | None = None, rules: tuple[Rule, ...] = RULES, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Find secrets in every row, scanning only what the ledger has not seen.

    A row is one version of a document: give all historical versions to cover
    the history.  ``ledger_path`` names a Parquet table that earlier calls
    wrote, to which new scans are added; without it the run starts a new ledger
    in the shared checkpoint folder.

    Returns one row per input row: the id column, ``blob`` (SHA-256 of the
    text) and ``spans``, an array of (start, rank, kind, end) in order of start,
    then rule, in code points with exclusive ends.  A null text counts as an
    empty one and has no spans; rows may repeat or lack an id; an empty table
    gives an empty result; other columns are ignored.
    """
    spark = docs.sparkSession
    text = F.coalesce(F.col(text_col), F.lit(""))
    path = ledger_path or work_dir(spark, "ledger")
    versions = docs.select(F.sha2(text, 256).alias("blob"), text.alias("text"))
    # An empty batch first makes sure that the table exists.
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(path)
    known = spark.read.schema(LEDGER).parquet(path)
    scan_new(versions, known, rules).write.mode("append").parquet(path)
    ledger = spark.read.schema(LEDGER).parquet(path)
    # Findings of rules and versions that are no longer used stay in the ledger but don't count.
    current = F.filter("findings", lambda f: f["rule"].isin([r.key for r in rules]))
    by_blob = ledger.select("blob", current.alias("findings")).where(F.size("findings") > 0).groupBy("blob")
    spans = F.transform(F.array_distinct(F.flatten(F.collect_list("findings"))), lambda f: _ranked(f, rules))
    found = saved(by_blob.agg(F.array_sort(spans).alias("spans")), "findings")
    rows = docs.select(F.col(id_col).alias("id"), F.sha2(text, 256).alias("blob"))
    return rows.join(found, "blob", "left").select(
        F.col("id").alias(id_col), "blob", F.coalesce("spans", F.array().cast(SPANS)).alias("spans")
    )


def _ranked(finding: Column, rules: tuple[Rule, ...]) -> Column:
    """A finding with its rule's kind and place among the current rules."""
    place = F.array_position(F.array(*(F.lit(r.key) for r in rules)), finding["rule"]).cast("int")
    kind = F.element_at(F.array(*(F.lit(r.kind) for r in rules)), place)
    return F.struct(finding["start"].alias("start"), (place - 1).alias("rank"), kind.alias("kind"), finding["end"].alias("end"))
