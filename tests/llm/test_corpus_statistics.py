"""Personal data, source audit and collocations against brute force, with odd rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from shelfscan.llm import collocations, personal_data, source_audit

SCHEMA = "doc_id long, text string, lang string, source string, count int, rank string"


def rows_of(spark, folder):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/documents.parquet").select("lang", "source", "text").collect()]


def made_up(spark):
    """Random short words in few languages and sources, and odd rows."""
    pick = random.Random(5)
    words = ["a", "Be", "ñu", "of", "the", "THE", "x1", "été", "c", "d"]
    rows = [(pick.choice(["en", "fr", None, ""]), pick.choice(["s1", "s2", "s3", None, "é"]),
             "".join(pick.choice(words) + pick.choice(["  ", " ", " ", ", ", "\t", "\n"]) for _ in range(pick.randint(0, 40))))
            for _ in range(400)]
    rows += [("en", "s1", "the of the of")] * 90 + [("en", "s9", None), ("de", "s1", "rare"), (None, None, None), ("en", "s2", "word " * 30_000)]
    frame = spark.createDataFrame([(n, text, lang, source, 1, "x") for n, (lang, source, text) in enumerate(rows)], SCHEMA)
    return rows, frame


def plain_audit(rows, least, top):
    groups, df = defaultdict(Counter), defaultdict(Counter)
    for lang, source, text in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        groups[lang or "", source or ""].update(terms)
        df[lang or ""].update(set(terms))
    found = []
    for lang in {lang for lang, _ in groups}:
        kept = [term for term, n in df[lang].items() if n >= least]

        def shares(counts):
            total = sum(counts[t] for t in kept)
            return {t: 1 + 10**9 * (counts[t] + 5) // (total + 5 * len(kept)) for t in kept}

        own = {source: shares(counts) for (of, source), counts in groups.items() if of == lang}
        whole = shares(sum((counts for (of, _), counts in groups.items() if of == lang), Counter()))
        for source, p in own.items():
            pairs = [(sum(abs(p[t] - q[t]) for t in kept), other) for other, q in own.items() if other != source]
            terms = [(p[t] - whole[t], t) for t in kept if groups[lang, source][t] and p[t] > whole[t]]
            for part, items in (("pair", pairs), ("term", terms)):
                ordered = sorted(items, key=lambda item: (-item[0], item[1].encode()))
                found += [(lang, source, part, item, value, rank) for rank, (value, item) in enumerate(ordered, 1)
                          if part == "pair" or rank <= top]
    return sorted(found)


def test_audit_of_made_up_texts(spark):
    rows, frame = made_up(spark)
    assert sorted(map(tuple, source_audit.audit_sources(frame, 5, 3).collect())) == plain_audit(rows, 5, 3)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_audit_of_documents(spark, data_root, folder):
    got = source_audit.source_divergence(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, got)) == plain_audit(rows_of(spark, f"{data_root}/{folder}"), 30, 50)


def plain_collocations(rows, least, top):
    counts, sizes = defaultdict(Counter), Counter()
    for lang, _, text in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", re.sub("[A-Z]", lambda m: m[0].lower(), text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang or ("und" if lang is None else "")] += len(words)
            for size in (1, 2, 3):
                counts["und" if lang is None else lang].update(
                    tuple(words[i:i + size]) for i in range(len(words) - size + 1))
    found = []
    for lang, f in counts.items():
        around = Counter()
        for phrase, n in f.items():
            if len(phrase) == 3 and n >= least:
                for part in (phrase[:2], phrase[1:]):
                    around[part] = max(around[part], n)
        kept = []
        for phrase, a in f.items():
            if len(phrase) > 1 and a >= least and 100 * around[phrase] < 50 * a:
                score, _, left, right = min((10**6 * a * a // (f[phrase[:k]] * f[phrase[k:]]), k, f[phrase[:k]], f[phrase[k:]])
                                            for k in range(1, len(phrase)))
                kept.append((-score, -a, " ".join(phrase).encode(), left, right))
        found += [(lang, rank, phrase.decode(), -a, left, right, sizes[lang], -score)
                  for rank, (score, a, phrase, left, right) in enumerate(sorted(kept)[:top], 1)]
    return sorted(found)


@pytest.mark.parametrize("small", [True, False])
def test_collocations_of_made_up_texts(spark, monkeypatch, small):
    rows, frame = made_up(spark)
    if small:  # many shards and ranges
        monkeypatch.setattr(collocations, "_RANGE_CHARS", 5000)
    assert sorted(map(tuple, collocations.mine_collocations(frame, 3, 40).collect())) == plain_collocations(rows, 3, 40)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_collocations_of_documents(spark, data_root, folder):
    got = collocations.document_collocations(spark, f"{data_root}/{folder}").collect()
    assert sorted(map(tuple, got)) == plain_collocations(rows_of(spark, f"{data_root}/{folder}"), 10, 2000)


def test_automata_add_up():
    texts = [b"a b c. a b d", b"a b c, b", b""]
    parts = [collocations._sorted_automaton(*collocations.phrase_paths([text])) for text in texts]
    whole = collocations._sorted_automaton(*collocations.phrase_paths(texts))
    again = collocations.unite([collocations.PhraseAutomaton.from_bytes(*part.to_bytes()) for part in parts])
    named = [{tuple(a.words[w] for w in path): n for path, n in zip(a.paths().tolist(), a.weights.tolist())} for a in (whole, again)]
    assert named[0] == named[1]
    assert named[0][b"a", b"b", b"c"] == 2


def plain_spans(text):
    """The same forms as regular expressions over the whole text."""
    def luhn(digits):
        return sum(sum(divmod(int(d) * (1 + i % 2), 10)) for i, d in enumerate(reversed(digits))) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        "ip": (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(part) <= 255 for part in m.split("."))),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(re.sub("[ -]", "", m)) <= 19 and luhn(re.sub("[ -]", "", m))),
        "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(re.sub("[^0-9]", "", m)) <= 15)}
    return [(kind, *m.span()) for kind, (pattern, holds) in rules.items() for m in re.finditer(pattern, text) if holds(m[0])]


def test_entities_by_form():
    # Made-up addresses and numbers, and random strings of the characters that matter.
    texts = ["a@b.c@d.e", "x@y z.w@q-r.st.", "1.2.3.4.5.6.7.8 001.2.3.255 1.2.3.256", "4111 1111-1111 1111 4111111111111112",
             "+1 (017) 555-7713 +12345678", "@a.b", "ñ.x@a.b", "a@b..c"]
    pick = random.Random(3)
    texts += ["".join(pick.choice("a1234.@+- ()ñ%") for _ in range(60)) for _ in range(20_000)]
    for text in texts:
        assert personal_data.entity_spans(text) == plain_spans(text), text
    assert personal_data.entity_spans("a" * 2_000_000 + "1" * 1_000_000) == []


def test_names_beside_an_address_reveal_it(spark):
    # Made-up people. Smith stands near the address only; "write" is everywhere.
    texts = [f"{word} write to Jane Smith at jane@example.com {word}" for word in ("now", "then", "soon", "later")]
    texts += [f"write {n} words" for n in range(300)] + [None, "", "Jane Smith", texts[0]]
    frame = spark.createDataFrame([(n, text, "en", "s", n, "r") for n, text in enumerate(texts)], SCHEMA)
    rows = sorted(map(tuple, personal_data.sanitise(frame).collect()))
    assert [row[:1] + row[2:] for row in rows] == [(n, "en", "s", n, "r") for n in range(len(texts))]
    cleaned = [row[1] for row in rows]
    assert cleaned[0].startswith("now write") and cleaned[0] == cleaned[-1]
    assert all("Smith" not in text and "[email]" in text for text in cleaned[:4])
    assert cleaned[4:-1] == texts[4:-1]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_every_document_is_searched(spark, data_root, folder):
    import hashlib
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{data_root}/{folder}/documents.parquet").collect()}
    rows = personal_data.personal_data_digests(spark, f"{data_root}/{folder}").collect()
    assert sorted(r.doc_id for r in rows) == sorted(texts)
    for row in rows:
        spans = plain_spans(texts[row.doc_id])
        listed = ",".join(f"{kind}:{a}:{b}" for kind, a, b in spans)
        assert row.base_sha256 == hashlib.sha256(listed.encode()).hexdigest()
        assert [row.n_email, row.n_ip, row.n_card, row.n_phone] == [sum(s[0] == k for s in spans) for k in personal_data.KINDS]
        assert row.spans.startswith(listed) and (listed or not row.spans)


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert source_audit.audit_sources(empty).count() == 0
    assert collocations.mine_collocations(empty).count() == 0
    assert personal_data.sanitise(empty).count() == 0
