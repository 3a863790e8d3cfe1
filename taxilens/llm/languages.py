"""Language identification in two steps: the family first, then the language within it.

A text is described by the share of its byte trigrams, hashed to a fixed
number of features.  One linear support vector machine for each family, against
all others, picks the family; one for each pair of languages in it votes for
the language.  The machines learn from a bounded sample of labelled texts.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

FEATURES = 4096
#: Language codes by family; a language not listed is a family of its own.
FAMILIES = {
    "germanic": ("en", "de", "nl", "sv", "da", "no", "nb", "nn", "is", "af"),
    "romance": ("fr", "es", "it", "pt", "ro", "ca", "gl", "oc"),
    "slavic": ("ru", "uk", "be", "pl", "cs", "sk", "sl", "hr", "sr", "bs", "bg", "mk"),
    "uralic": ("fi", "et", "hu"),
    "turkic": ("tr", "az", "kk", "uz"),
    "indic": ("hi", "ur", "bn", "mr", "ne", "gu", "pa"),
}
UNKNOWN = "und"


class Machine(NamedTuple):
    """A linear machine, positive for one class and negative for the other."""

    weights: np.ndarray
    bias: float

    def margin(self, shares: np.ndarray) -> float:
        return float(np.clip(self.weights @ shares + self.bias, -10, 10))


class LanguageModel(NamedTuple):
    """Languages by family, a machine for each family, and one for each pair of languages in a family."""

    families: dict[str, list[str]]
    family_machines: dict[str, Machine]
    pair_machines: dict[tuple[str, str], Machine]


def fit_machine(shares: np.ndarray, positive: np.ndarray, strength: float = 100.0, steps: int = 200) -> Machine:
    """Support vector machine with squared hinge loss, by accelerated gradient steps.

    Both classes weigh the same, however many rows they have.
    """
    rows = np.hstack([shares, np.ones((len(shares), 1))]).astype(np.float32)
    sign = np.where(positive, np.float32(1), np.float32(-1))
    cost = (strength / np.where(positive, positive.sum(), (~positive).sum())).astype(np.float32)
    step = np.float32(1 / (1 + 2 * (cost * (rows**2).sum(axis=1)).sum()))
    now = before = np.zeros(rows.shape[1], np.float32)
    for i in range(steps):
        ahead = now + np.float32(i / (i + 3)) * (now - before)
        short = np.maximum(0, 1 - sign * (rows @ ahead))
        before, now = now, ahead - step * (ahead - 2 * rows.T @ (cost * sign * short))
    return Machine(now[:-1], float(now[-1]))


def trigram_shares(text: str) -> np.ndarray:
    """Square roots of the hashed shares of the lower-cased text's byte trigrams (a unit vector, or zeros)."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass"), np.uint8).astype(np.uint32)
    grams = data[:-2] | data[1:-1] << np.uint32(8) | data[2:] << np.uint32(16)
    counts = np.bincount((grams * np.uint32(2654435761)) >> np.uint32(20), minlength=FEATURES)
    return np.sqrt(counts / max(1, counts.sum())) if len(data) > 2 else np.zeros(FEATURES)


def _shares(texts: pd.Series) -> pd.Series:
    return pd.Series([trigram_shares(t).astype(np.float32).tobytes() for t in texts])


def fit_languages(docs: DataFrame, per_language: int = 500) -> LanguageModel:
    """Learn from labelled documents: ``doc_id``, ``text`` and ``lang``.

    Rows with a null text or ``lang`` are left out.  At most ``per_language``
    documents of each language are used, at least one, and about so many of a
    large one; they are chosen by a hash of id and text, and the others are only
    counted.  Ids may be null or repeated.
    """
    order = F.pmod(F.xxhash64("doc_id", "text"), F.lit(2**40))
    labelled = docs.where("lang is not null and text is not null").select("lang", "text", order.alias("place"))
    counts = labelled.groupBy("lang").agg(F.count("*").alias("n"), F.min("place").alias("first")).collect()
    found = {r["lang"]: max(r["first"] + 1, 2**40 * per_language // r["n"]) for r in counts}
    families: dict[str, list[str]] = {}
    for lang in sorted(found):
        families.setdefault(next((f for f, langs in FAMILIES.items() if lang in langs), lang), []).append(lang)
    if len(found) < 2:
        return LanguageModel(families, {}, {})
    end = F.create_map(*(F.lit(x) for item in found.items() for x in item))[F.col("lang")]
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("place"))
    chosen = labelled.where(F.col("place") < end).withColumn("rank", rank).where(F.col("rank") <= per_language)
    rows = chosen.select("lang", F.pandas_udf(_shares, "binary")("text").alias("shares")).collect()
    langs = np.array([r["lang"] for r in rows])
    shares = np.array([np.frombuffer(r["shares"], np.float32) for r in rows], np.float32).reshape(-1, FEATURES)
    family_machines = {}
    if len(families) > 1:
        family_machines = {f: fit_machine(shares, np.isin(langs, own)) for f, own in families.items()}
    pair_machines = {}
    for pair in (p for own in families.values() for p in combinations(own, 2)):
        two = np.isin(langs, pair)
        pair_machines[pair] = fit_machine(shares[two], langs[two] == pair[0])
    return LanguageModel(families, family_machines, pair_machines)


def identify(text: str | None, model: LanguageModel) -> tuple[str, float]:
    """The language of a text and how sure the model is, from 0 to 1."""
    if not text or not model.families or not any(map(str.isalpha, text)):
        return UNKNOWN, 0.0
    shares = trigram_shares(text)
    odds = {f: np.exp(2 * m.margin(shares)) for f, m in model.family_machines.items()}
    family = max(odds, key=odds.get) if odds else next(iter(model.families))
    sure = odds[family] / sum(odds.values()) if odds else 1.0
    languages = model.families[family]
    wins, trust = dict.fromkeys(languages, 0), dict.fromkeys(languages, 0.0)
    for pair, machine in model.pair_machines.items():
        if pair[0] in wins:
            first = 1 / (1 + np.exp(-2 * machine.margin(shares)))
            wins[pair[int(first < 0.5)]] += 1
            trust[pair[0]] += first
            trust[pair[1]] += 1 - first
    best = max(languages, key=lambda lang: (wins[lang], trust[lang]))
    return best, float(sure * (trust[best] / (len(languages) - 1) if len(languages) > 1 else 1.0))


def predicted_language(text: str, model: LanguageModel) -> Column:
    """The language of column ``text`` as a struct of ``lang`` and ``score``.

    A null text, or one without a letter, gives ``und`` with score 0, and so
    does every text when the model has seen no labels.
    """

    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([identify(t, model) for t in texts], columns=["lang", "score"])

    return F.pandas_udf(predict, "lang string, score double")(text)
