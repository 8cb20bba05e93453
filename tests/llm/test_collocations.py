"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

from shelfscope.llm import collocations


def _plain(rows, least, most):
    counts, totals = {}, Counter()
    for _, text, lang, _ in rows:
        found = counts.setdefault(lang or "und", Counter())
        lowered = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split("[.,;:!?\n-\r]", lowered):
            words = re.findall("[^ \t]+", piece)
            totals[lang or "und"] += len(words)
            found.update(tuple(words[at : at + size]) for size in range(1, 6) for at in range(len(words) - size + 1))
    for lang, found in counts.items():
        chosen = {phrase: a for phrase, a in found.items() if len(phrase) > 1 and a >= least}
        inside = Counter()
        for phrase, a in chosen.items():
            for size in range(2, len(phrase)):
                for at in range(len(phrase) - size + 1):
                    inside[phrase[at : at + size]] = max(inside[phrase[at : at + size]], a)
        scored = []
        for phrase, a in chosen.items():
            if inside[phrase] < a:
                cuts = [(found[phrase[:k]], found[phrase[k:]]) for k in range(1, len(phrase))]
                score, _, left, right = min((1000 * a * totals[lang] // (left * right), k, left, right) for k, (left, right) in enumerate(cuts))
                scored.append((-score, -a, " ".join(phrase).encode(), left, right))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:most], 1):
            yield lang, rank, phrase.decode(), -a, left, right, totals[lang], -score


def _rows(draw):
    common = [f"w{number}" for number in range(12)] + ["The", "é", "日本", "x\x1cy", "\xa0"]
    for at in range(400):
        words = [draw.choice(common if draw.random() < 0.8 else ["A new Phrase of words", "rare%d" % draw.randrange(500)]) for _ in range(draw.randint(0, 60))]
        yield at, "".join(word + draw.choice([" ", " ", " ", "  ", "\t", ". ", "\n", ","]) for word in words), draw.choice(["en", "fr", None]), None


def test_collocations_equal_a_plain_count(spark, write_documents, odd_rows, monkeypatch):
    rows = [*odd_rows, *_rows(random.Random(9))]
    docs = spark.read.parquet(f"{write_documents(rows)}/documents.parquet")
    expected = set(_plain(rows, 20, 1500))
    assert len(expected) > 200
    assert set(map(tuple, collocations.mine_collocations(docs, 20, 1500).collect())) == expected
    monkeypatch.setattr(collocations, "GROUP_WINDOWS", 2000)  # many groups, and common first words that are split
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 5000)
    assert set(map(tuple, collocations.mine_collocations(docs, 20, 1500).collect())) == expected


def test_an_empty_corpus_has_no_collocations(spark, write_documents):
    assert collocations.document_collocations(spark, write_documents([])).collect() == []
