"""The source audit on made-up documents, against a plain version of the same arithmetic."""

import random
import re
from collections import Counter

import numpy as np

from opencatalog.llm import source_audit

SCHEMA = "doc_id bigint, text string, lang string, source string"


def made_up_documents():
    draw = random.Random(3)
    words = [a + b for a in "Ab Cé dû x9y".split() for b in "one two ÉCOLE three four".split()]
    rows = [(i, " ".join(draw.choices(words, k=draw.randrange(1, 60))) + "-1.", draw.choice(["en", "fr"]),
             f"s{draw.randrange(4)}") for i in range(80)]
    rows += rows[:5] + [(90, None, "en", "s0"), (91, "", "en", "only here"), (92, "12 34", None, None),
                        (93, "lone word", "de", "s1"), (94, None, "de", "s2"), (95, "ab" * 9000, "en", "s1")]
    return rows


def plain_audit(rows, minimum, top):
    documents, count, groups = {}, {}, {}
    for _, text, lang, source in rows:
        text, lang, source = (x or "" for x in (text, lang, source))
        found = [re.sub("[A-Z]", lambda m: m[0].lower(), w)
                 for w in re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)]
        documents.setdefault(lang, Counter()).update(set(found))
        count.setdefault((lang, source), Counter()).update(found)
        groups.setdefault(lang, set()).add(source)
    out = set()
    for lang, sources in groups.items():
        kept = [t for t, n in documents[lang].items() if n >= minimum]

        def shares(counts):
            total = sum(counts[t] for t in kept) + len(kept)
            return {t: 1 + 10 ** 9 * (counts[t] + 1) // total for t in kept}

        p = {s: shares(count[lang, s]) for s in sources}
        q = shares(sum((count[lang, s] for s in sources), Counter()))
        for s in sources:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode()) for o in sources - {s}]
            terms = [(-((p[s][t] - q[t]) ** 2 // q[t]), t.encode()) for t in kept
                     if count[lang, s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def test_audit_equals_the_plain_arithmetic(spark, monkeypatch):
    rows = made_up_documents()
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    expected = plain_audit(rows, 3, 4)
    assert {tuple(r) for r in source_audit.audit_sources(docs, top=4).collect()} == expected
    # spills after every document, slices of a few bytes, and several groups of terms give the same
    for name, value in (("STRIPE_ENTRIES", 1), ("SLICE_BYTES", 7), ("TERMS_PER_GROUP", 5), ("CELLS", 8)):
        monkeypatch.setattr(source_audit, name, value)
    clashing = docs.withColumns({"value": docs["text"], "n": docs["lang"], "part": docs["doc_id"]})
    found = source_audit.audit_sources(clashing, top=4).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_no_documents_give_no_rows(spark):
    assert source_audit.audit_sources(spark.createDataFrame([], SCHEMA)).collect() == []


def test_shares_stay_exact_beyond_64_bits():
    counts, total = np.array([10 ** 12 + 7, 0, 3 * 10 ** 12]), np.array([3 * 10 ** 12 + 11])
    assert source_audit.shares(counts, total).tolist() == [
        1 + 10 ** 9 * (n + 1) // int(total[0]) for n in counts.tolist()]
