"""Find secrets such as keys and passwords in texts.

A trigram inverted index narrows the search: each rule's expression gives a
Boolean query over trigrams that any match contains, the postings of those
trigrams are intersected, and only the candidates are matched.  A rule without
a mandatory trigram is matched against every text.  Everything is built from
Spark's own functions.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from taxilens.llm.scratch import unused_name
from taxilens.llm.trigrams import trigram_query


class Rule(NamedTuple):
    """A kind of secret: an expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: A private key from its BEGIN line through its END line.  Where END is missing, the key ends with its base64 lines:
#: lines of nothing else, or runs of 32 characters and more with a few quotes, prefixes or spaces between them.
#: The groups are possessive: the matcher then needs no stack for each line of a long key.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----(?:"
    r"[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z ]*PRIVATE KEY-----"
    r"|(?:[\x20\t\r\n]++(?:Proc-Type|DEK-Info):[^\r\n]*+)*+"
    r"(?:[^A-Za-z0-9/=]{1,12}[A-Za-z0-9+/=]{32,}+|(?:\r?\n|\\n)[\x20\t]*+[A-Za-z0-9+/=]++(?![^\r\n\\]))*+)"
)
#: Rules in order of precedence among spans that start together.
RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        least=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", least=20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
    Rule("private_key", PRIVATE_KEY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+"),
)


def trigram_postings(docs: DataFrame, trigrams: Sequence[str]) -> DataFrame:
    """Inverted index of ``docs``: one row for each given trigram in each lower-cased text."""
    lowered = docs.select("doc_id", F.lower("text").alias("text"))
    present = [F.when(F.contains("text", F.lit(t)), F.lit(t)) for t in trigrams]
    return lowered.select("doc_id", F.explode(F.array_compact(F.array(*present))).alias("trigram"))


def _candidates(docs: DataFrame, queries: dict[str, list[frozenset[str]]], name: str) -> DataFrame:
    """For each document, the kinds of rules whose trigram query it satisfies, in column ``name``."""
    clauses = [
        (trigram, kind, i, 1 << bit, (1 << len(clause)) - 1)
        for kind, query in queries.items()
        for i, clause in enumerate(query)
        for bit, trigram in enumerate(sorted(clause))
    ]
    asked = docs.sparkSession.createDataFrame(clauses, "trigram string, kind string, clause int, bit long, every long")
    return (
        trigram_postings(docs, sorted({c[0] for c in clauses}))
        .join(F.broadcast(asked), "trigram")
        .groupBy("doc_id", "kind", "clause", "every")
        .agg(F.bit_or("bit").alias("present"))
        .where("present = every")
        .groupBy("doc_id")
        .agg(F.collect_set("kind").alias(name))
    )


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """All matches of a rule, from left to right, as (start, order, end, kind)."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    checked = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), F.length).alias("gap"),
        F.transform(matches, F.length).alias("match"),
        F.transform(checked, F.length).alias("checked"),
    )
    none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")

    def step(state: Column, part: Column) -> Column:
        start = state["at"] + part["gap"]
        end = start + F.coalesce(part["match"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(order).alias("order"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        kept = F.when(part["checked"] >= rule.least, F.concat(state["found"], F.array(span))).otherwise(state["found"])
        return F.struct(end.alias("at"), kept.alias("found"))

    found = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("found")), step, lambda s: s["found"])
    return F.when(F.regexp_like(text, pattern), found).otherwise(none)


def find_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES, name: str = "secrets") -> DataFrame:
    """Add ``secrets`` (or another ``name``): the spans of each text that a rule matches.

    ``docs`` has ``doc_id`` and ``text``; its other columns stay.  A span has
    ``start`` and ``end`` (in characters, end exclusive), ``kind`` and the
    rule's ``order``; spans are sorted by start, then rule.  Matches of one rule
    never overlap, those of different rules may.  A null text has no spans.
    Rows with a null or repeated ``doc_id`` are matched like all others.
    """
    kinds = unused_name(docs, "kinds")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    if queries:
        docs = docs.join(_candidates(docs, queries, kinds), "doc_id", "left")
    else:
        docs = docs.withColumn(kinds, F.lit(None).cast("array<string>"))
    text = F.coalesce("text", F.lit(""))
    found = []
    for order, rule in enumerate(rules):
        spans = _spans(text, rule, order)
        if rule.kind in queries:
            possible = F.col("doc_id").isNull() | F.coalesce(F.array_contains(kinds, rule.kind), F.lit(False))
            spans = F.when(possible, spans).otherwise(F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>"))
        found.append(spans)
    return docs.withColumn(name, F.array_sort(F.concat(*found))).drop(kinds)


def redact_secrets(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Replace each secret in ``text`` by its kind in angle brackets; overlapping secrets become one."""

    def step(state: Column, span: Column) -> Column:
        inside = span["start"] < state["at"]
        before = F.substring("text", state["at"] + 1, span["start"] - state["at"])
        out = F.when(inside, state["out"]).otherwise(F.concat(state["out"], before, F.lit("<"), span["kind"], F.lit(">")))
        return F.struct(F.greatest(state["at"], span["end"]).alias("at"), out.alias("out"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    end = lambda s: F.concat(s["out"], F.substring("text", s["at"] + 1, F.length("text")))
    spans = unused_name(docs, "secrets")
    clean = F.when(F.size(spans) > 0, F.aggregate(spans, start, step, end)).otherwise(F.col("text"))
    return find_secrets(docs, rules, spans).withColumn("text", clean).drop(spans)
