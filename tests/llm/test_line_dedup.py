"""Repeated passages go, and whatever goes still stands whole at its first place."""

import random
from collections import defaultdict

import pytest
import xxhash

from shelfscope.llm import line_dedup


def _line(name: object) -> str:
    return f"the line named {name} is longer than forty characters"


def _left(texts: list[list[str]]) -> list[list[str]]:
    """The lines left of each text, worked out one place at a time."""
    chunks = [line_dedup.chunks_of([xxhash.xxh3_64_intdigest(line) for line in lines]) for lines in texts]
    first_chunk, first_pair, pairs = {}, {}, defaultdict(list)
    gone_chunks, kept_chunks, gone = set(), set(), set()
    for doc, lines in enumerate(texts):
        for chunk in dict.fromkeys(chunks[doc]):
            members = [at for at in range(len(lines)) if chunks[doc][at] == chunk]
            if len(members) > 1:
                first = first_chunk.setdefault(tuple(lines[at] for at in members), (doc, chunk))
                if first != (doc, chunk):
                    gone_chunks.add((doc, chunk))
                    kept_chunks.add(first)
                    gone.update((doc, at) for at in members)
        for at in range(len(lines) - 1):
            first = first_pair.setdefault((lines[at], lines[at + 1]), (doc, at))
            if first != (doc, at):
                pairs[first].append((doc, at))

    def of(doc, at):
        return {(doc, chunks[doc][at]), (doc, chunks[doc][at + 1])}

    def cut(first, pair):
        return {(pair[0], at) for at in (pair[1], pair[1] + 1)} - {(first[0], first[1] + 1)}

    able = [
        (first, pair) for first, found in pairs.items() for pair in found
        if not of(*pair) & kept_chunks and not of(*first) & gone_chunks and not (len(of(*pair)) == 1 and of(*pair) <= gone_chunks)
    ]
    taken = set().union(*(cut(first, pair) for first, pair in able))
    for first, pair in able:
        if not {first, (first[0], first[1] + 1)} & taken:
            gone |= cut(first, pair)
    return [[line for at, line in enumerate(lines) if (doc, at) not in gone] for doc, lines in enumerate(texts)]


@pytest.mark.parametrize("seed", [1, 2])
def test_random_lines_equal_a_plain_version(spark, write_documents, seed):
    draw = random.Random(seed)
    passages = [[_line(f"{number}-{at}") for at in range(draw.randint(2, 40))] for number in range(12)]
    texts = []
    for _ in range(80):
        lines = []
        for _ in range(draw.randint(0, 4)):
            passage = draw.choice(passages)
            begin = draw.choice([0, draw.randrange(len(passage))])
            lines += passage[begin : draw.choice([None, draw.randint(begin, len(passage))])]
            lines += [_line(draw.randrange(60)) for _ in range(draw.randint(0, 3))]
        texts.append(lines)
    rows = [(doc, "\n".join(lines), None, None) for doc, lines in enumerate(texts)]
    found = {row.doc_id: row.text.splitlines() for row in line_dedup.deduplicated_documents(spark, write_documents(rows)).collect()}
    assert [found[doc] for doc in range(len(texts))] == _left(texts)
    assert sum(map(len, found.values())) < sum(map(len, texts)) / 2


def test_two_lines_stay_together_somewhere(spark, write_documents):
    a, b, c = map(_line, "abc")
    rows = [(at, "\n".join(lines), None, None) for at, lines in enumerate([(a, b), (a, b, c), (b, c)])]
    found = {row.doc_id: row.text.split("\n") for row in line_dedup.deduplicated_documents(spark, write_documents(rows)).collect()}
    assert found[0] == [a, b] and [b, c] in (found[1][-2:], found[2])


def test_chunks_do_not_depend_on_what_stands_before():
    draw = random.Random(3)
    lines = [draw.getrandbits(64) for _ in range(400)]

    def ends(hashes):
        chunks = line_dedup.chunks_of(hashes)
        return {len(hashes) - at for at in range(1, len(hashes)) if chunks[at] != chunks[at - 1]}

    known, shifted = ends(lines), ends([draw.getrandbits(64) for _ in range(7)] + lines)
    assert len(known) > 20 and {end for end in known ^ shifted if end < 350} == set()
    assert all(size > 1 for size in [line_dedup.chunks_of(lines).count(chunk) for chunk in range(len(known))])


def test_only_texts_that_may_lose_lines_are_cut_in_python(spark, write_documents, monkeypatch):
    seen, cut = spark.sparkContext.accumulator(0), line_dedup._cut

    def counted(batches):
        for batch in batches:
            seen.add(batch.num_rows)
            yield from cut(iter([batch]))

    monkeypatch.setattr(line_dedup, "_cut", counted)
    own = [f"{_line(f'{doc}-a')}\n{_line(f'{doc}-b')}" for doc in range(60)]
    rows = [(doc, text, None, None) for doc, text in enumerate([*own, own[0], None])]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.deduplicated_documents(spark, write_documents(rows)).collect()}
    assert found == {**{doc: (text, 0) for doc, text in enumerate(own)}, 60: ("", 1), 61: (None, 0)}
    assert 1 <= seen.value <= 5
