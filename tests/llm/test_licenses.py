"""Licence notices placed in made-up texts."""

import random
import time
from functools import cache

from taxilens.llm.licenses import HEADINGS, NAMING, NOTICES, WORDINGS, align, find_notices, license_notices, templates_of


def test_alignment_is_increasing_and_matches():
    rng = random.Random(1)
    for _ in range(200):
        a, b = ([rng.choice("abcdefghijkl") for _ in range(rng.randrange(25))] for _ in range(2))
        pairs = align(a, b)
        assert all(a[i] == b[j] for i, j in pairs)
        assert all(x[0] < y[0] and x[1] < y[1] for x, y in zip(pairs, pairs[1:], strict=False))
    assert align(list("xabcdy"), list("abcd")) == [(1, 0), (2, 1), (3, 2), (4, 3)]


def test_notices_are_found_where_they_stand(spark):
    rng = random.Random(2)
    filler = lambda: " ".join(rng.choices(["the", "of", "license", "under", "version", "public", "work", "lorem"], k=30))
    rows, expected = [(900, None), (901, ""), (902, "the license of the work " * 2000)], []
    for i, (name, wordings) in enumerate(NOTICES.items()):
        for j, wording in enumerate(wordings):
            before = filler() + ".\n"
            rows.append((10 * i + j, before + wording.upper() + "\n" + filler() + "\n" + wording))
            expected += [(10 * i + j, name)] * 2
    found = license_notices(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, start int")).collect()
    assert sorted((r.doc_id, r.license) for r in found) == sorted(expected)
    texts = dict(rows)
    for r in found:
        assert r.coverage >= 0.8 and texts[r.doc_id][r.start : r.end].lower().split()[0] in ("released", "licensed", "this")


def test_changed_words_lower_the_coverage(spark):
    text = "This work is licensed under the GNU General Public Licence, version 3."
    (found,) = license_notices(spark.createDataFrame([(1, text)], "doc_id long, text string")).collect()
    assert found.license == "GPL-3.0" and 0.8 <= found.coverage < 1
    assert license_notices(spark.createDataFrame([(1, "version 3 of the work")], "doc_id long, text string")).count() == 0


def test_full_texts_are_found_with_changed_and_inserted_words():
    rng = random.Random(3)
    templates = templates_of(WORDINGS)
    for name, wordings in WORDINGS.items():
        for wording in (w for w in wordings if len(w.split()) > 30):
            words = wording.split()
            for i in rng.sample(range(5, len(words) - 5), len(words) // 20):
                words[i] = words[i] if any(map(str.isdigit, words[i])) or words[i].lower() in NAMING else "changed"
            for i in rng.sample(range(5, len(words) - 5), len(words) // 20):
                words.insert(i, "inserted")
            before = "lorem ipsum of the work " * 20
            text = before + " ".join(words) + " and so on in the work" * 20
            ((found, start, end, coverage),) = find_notices(text, templates, 0.8)
            assert (found, start) == (name, len(before)) and 0.8 <= coverage < 1
            assert abs(end - len(before) - len(" ".join(words))) < 30


def test_notices_need_the_words_that_name_the_licence():
    cases = {
        "Released under the BSD License": [],
        "Licensed under CC BY 4.0": ["CC-BY-4.0"],
        "Licensed under CC BY-SA 4.0": ["CC-BY-SA-4.0"],
        "Licensed under CC BY-NC 4.0": ["CC-BY-NC-4.0"],
        "This work is licensed under the GNU General Public License, version 2.": ["GPL-2.0"],
        "This work is licensed under the GNU General Public License, version 3.0.": ["GPL-3.0"],
        "This work is licensed under the GNU Lesser General Public License, version 3.": ["LGPL-3.0"],
        "Licensed under the Apache License, Version 1.1.": [],
    }
    for notices in (WORDINGS, NOTICES):
        templates = templates_of(notices)
        for text, names in cases.items():
            assert [f[0] for f in find_notices(text, templates, 0.8)] == [n for n in names if n in notices], text


def test_tags_and_headings_are_found():
    templates = templates_of(WORDINGS) + templates_of(HEADINGS, heading=True)
    cases = {
        "// SPDX-License-Identifier: MIT\nint main;": ["MIT"],
        "# SPDX-License-Identifier: (MIT OR Apache-2.0)\n": ["MIT", "Apache-2.0"],
        "SPDX-License-Identifier: GPL-2.0-or-later WITH Classpath-exception-2.0": ["GPL-2.0"],
        "SPDX-License-Identifier: ": [],
        "MIT License\n\nCopyright (c) 2020": ["MIT"],
        "# BSD 3-Clause license #": ["BSD-3-Clause"],
        "  Apache License\n  Version 2.0, January 2004\n": ["Apache-2.0"],
        "GNU GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["GPL-3.0"],
        "GNU LESSER GENERAL PUBLIC LICENSE\nVersion 3, 29 June 2007": ["LGPL-3.0"],
        "She asked what the MIT License says.": [],
    }
    for text, names in cases.items():
        found = find_notices(text, templates, 0.8)
        assert [f[0] for f in found] == names, text
        assert all(text[start:end].strip() for _, start, end, _ in found)


def test_time_grows_with_the_notices():
    templates = templates_of(WORDINGS) + templates_of(HEADINGS, heading=True)
    seconds = []
    for count in (4_000, 16_000):
        text = "Released under the MIT License. Some words between them. " * count
        start = time.process_time()
        assert len(find_notices(text, templates, 0.8)) == count
        seconds.append(time.process_time() - start)
    assert seconds[1] < 8 * seconds[0]


def test_alignment_finds_whole_templates_like_a_longest_common_subsequence():
    """Where no word repeats, patience alignment covers as much as any alignment can."""
    rng = random.Random(4)
    for _ in range(200):
        a, b = (rng.sample("abcdefghijklmnop", rng.randrange(1, 12)) for _ in range(2))

        @cache
        def longest(i, j, a=a, b=b):
            if i == len(a) or j == len(b):
                return 0
            return max(longest(i + 1, j), longest(i, j + 1), (a[i] == b[j]) + longest(i + 1, j + 1))

        assert len(align(a, b)) == longest(0, 0)
