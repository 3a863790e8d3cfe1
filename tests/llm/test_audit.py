"""The filter audit against filters applied one after the other."""

from __future__ import annotations

import re
from itertools import permutations

from taxilens.llm import queries
from taxilens.llm.audit import copies_of_earlier

DOCS = "doc_id long, text string, lang string, source string"


def fails(text: str) -> dict[str, bool]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    return {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": bool(re.search("[#$%&*|]", text)),
    }


def brute_force(docs, labels):
    """Apply the five filters in every order, row by row."""
    rows = []
    for i, (doc_id, text, lang) in enumerate(docs):
        text = text or ""
        copy = any(doc_id is not None and other is not None and other < doc_id and (t or "") == text for other, t, _ in docs)
        rows.append((i, lang or "", labels.get(doc_id, (0, 0)), {k for k, v in (fails(text) | {"E": copy}).items() if v}))
    found = {}
    for part in {r[1] for r in rows}:
        own, removed_in = [r for r in rows if r[1] == part], dict.fromkeys("ABCDE", 0)
        for order in map("".join, permutations("ABCDE")):
            left = own
            for step, name in enumerate(order, 1):
                removed = [r for r in left if name in r[3]]
                redundant = sum(name in r[3] for r in own) - len(removed)
                left = [r for r in left if name not in r[3]]
                lost = [sum(r[2][k] == 1 for r in removed) for k in (0, 1)]
                found[part, order, step] = [len(left), len(removed), redundant, sum(r[3] == {name} for r in own), *lost]
                removed_in[name] += len(removed)
        for (p, order, step), counts in found.items():
            if p == part:
                counts.append(removed_in[order[step - 1]])
    return found


def audited(spark, tmp_path, docs, labels):
    spark.createDataFrame([(*d, "web") for d in docs], DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    rows = [(k, *v) for k, v in labels.items()]
    spark.createDataFrame(rows, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    return {tuple(r)[:3]: list(tuple(r)[3:]) for r in queries.filter_audit(spark, str(tmp_path)).collect()}


def test_counts_equal_those_of_filtering_in_every_order(spark, tmp_path):
    plain = " ".join(f"word{i}" for i in range(120))
    texts = [plain, plain, plain + " |", "short text", "short text", None, "", "same " * 150, "ABC " * 110, "x y", plain.upper(), plain]
    docs = [(i, t, ("en", "de", None, "")[i % 4]) for i, t in enumerate(texts)]
    docs += [(None, "short text", "en"), (None, plain, "en"), (3, "short text", "en"), (3, "short text", "de"), (0, "other", "en")]
    labels = {0: (1, 0), 1: (1, 1), 3: (0, 1), 4: (None, 1), 11: (1, None), 99: (1, 1)}
    assert audited(spark, tmp_path, docs, labels) == brute_force(docs, labels)


def test_empty_table(spark, tmp_path):
    assert audited(spark, tmp_path, [], {}) == {}


def test_a_text_with_very_many_copies_is_split(spark):
    docs = spark.range(25_001).selectExpr("id as doc_id", "if(id % 5 = 0, concat('own ', id), 'same') as text", "id as _n")
    found = copies_of_earlier(docs)
    assert found.columns == docs.columns
    assert found.selectExpr("count(*)", "min(doc_id)", "count_if(text != 'same')").first()[:] == (19_999, 2, 0)
