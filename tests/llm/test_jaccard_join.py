"""Groups of alike texts against a comparison of all pairs."""

import random
from collections import Counter

from shelfscope.llm import jaccard_join


def _plain(rows):
    sets = []
    for _, text, *_ in rows:
        words = (text or "").encode().lower().split()
        sets.append(frozenset(tuple(words[at : at + 5]) for at in range(max(1, len(words) - 4))) if words else frozenset())
    group = {own: {own} for own in sets}
    different = list(group)
    for at, one in enumerate(different):
        for other in different[:at]:
            if one and other and 100 * len(one & other) >= 80 * len(one | other) and group[one] is not group[other]:
                group[one] |= group[other]
                for member in group[other]:
                    group[member] = group[one]
    smallest = {}
    for (doc_id, *_), own in zip(rows, sets, strict=True):
        if doc_id is not None:
            key = id(group[own])
            smallest[key] = min(doc_id, smallest.get(key, doc_id))
    for (doc_id, *_), own in zip(rows, sets, strict=True):
        yield doc_id, len(own), smallest.get(id(group[own])) if own else doc_id


def test_groups_equal_a_comparison_of_all_pairs(spark, write_documents, odd_rows, monkeypatch):
    monkeypatch.setattr(jaccard_join, "GROUP_SHINGLES", 3000)
    draw = random.Random(10)
    passage = " ".join(f"shared{at}" for at in range(60))  # stands in many texts that are otherwise different
    rows = list(odd_rows)
    for family in range(25):
        words = [f"w{draw.randrange(3000)}" for _ in range(draw.randint(3, 200))]
        for _ in range(draw.choice([1, 2, 40])):  # copies with more and more changes, so that groups are chains
            text = " ".join(words) + (f" {passage}" if family % 3 == 0 else "")
            rows.append((1000 + draw.randrange(10**6), text, None, None))
            if draw.random() < 0.8:
                words[draw.randrange(len(words))] = f"w{draw.randrange(3000)}"
    expected = Counter(_plain(rows))
    assert len({component for _, _, component in expected}) > 40
    found = jaccard_join.document_components(spark, write_documents(rows)).collect()
    assert Counter(map(tuple, found)) == expected


def test_an_empty_table_has_no_groups(spark, write_documents):
    assert jaccard_join.document_components(spark, write_documents([])).collect() == []


def test_near_copies_are_compared_with_the_least_changed_one_and_not_with_each_other(spark, write_documents, monkeypatch):
    draw, compared = random.Random(3), []

    def counted(pairs, sets):
        compared.append(pairs.count())
        return compare(pairs, sets)

    compare = jaccard_join._compared
    monkeypatch.setattr(jaccard_join, "_compared", counted)
    words = [f"w{at}" for at in range(150)]
    rows = [(500, " ".join(words), None, None)]
    for doc_id in range(200):  # copies with three changed words: alike to the text above, but seldom to each other
        changed = {at: f"changed{doc_id}" for at in draw.sample(range(150), 3)}
        rows.append((doc_id, " ".join(changed.get(at, word) for at, word in enumerate(words)), None, None))
    found = jaccard_join.document_components(spark, write_documents(rows)).collect()
    assert {row.component_id for row in found} == {0}
    assert sum(compared) <= (jaccard_join.FIRST_HEADS + 1) * len(rows)
