"""Near copies: against comparing all documents that share a shingle, in plain Python."""

from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

from wharf.llm.ngram_join import similar_documents


def expected(rows: list) -> dict:
    sets = {}
    for key, text in rows:
        words = (text or "").lower().split()
        sets[key] = {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()
    holders: dict = {}
    for key, found in sets.items():
        for shingle in found:
            holders.setdefault(shingle, []).append(key)
    common = Counter(pair for keys in holders.values() for pair in combinations(sorted(keys), 2))
    component = {key: key for key in sets}
    for (a, b), n in common.items():
        if 100 * n >= 80 * (len(sets[a]) + len(sets[b]) - n):
            low, high = sorted((component[a], component[b]))
            component = {key: low if c == high else c for key, c in component.items()}
    return {key: (len(found), component[key]) for key, found in sets.items()}


def test_edited_copies_of_one_text(spark):
    """Texts edited from one original lie on both sides of the threshold, many of them just beyond it."""
    draw = random.Random(9)
    original = [f"w{i}" for i in range(60)]
    rows = [(-1, None), (-2, " "), (-3, "Two words"), (-4, "two WORDS")]
    for key in range(250):
        words = list(original)
        for _ in range(draw.randint(0, 5)):
            words[draw.randrange(60)] = f"x{draw.randrange(9999)}"
        rows.append((key, " ".join(words)))
    rows += [(1000 + i, " ".join(f"u{draw.randrange(3000)}" for _ in range(80))) for i in range(50)]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in similar_documents(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert found == expected(rows)
    assert 60 < len({component for _, component in found.values()}) < 250
