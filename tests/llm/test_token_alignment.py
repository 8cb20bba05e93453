"""Token alignment against a plain version that compares every pair of tokens."""

import hashlib
import os
import random
from collections import Counter

import sentencepiece
from tokenizers import Tokenizer

from shelfscope.llm import token_alignment


def _plain_tokens(text):
    """The ids and byte ranges of both sides, or nothing if either does not give the text back."""
    folder = os.environ["TOKENIZER_DIR"]
    byte_level = Tokenizer.from_file(os.path.join(folder, token_alignment.BYTE_LEVEL_FILE))
    byte_level.encode_special_tokens = True
    pieces = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, token_alignment.PIECE_FILE))

    def tokens(text):
        if not text:
            return [], []
        whole, sides = b" " + text.encode(), []
        encoded = byte_level.encode(" " + text, add_special_tokens=False)
        for ids, written in (
            (encoded.ids, [_byte_level(token) for token in encoded.tokens]),
            (found := pieces.encode(text), [_piece(pieces.id_to_piece(number)) for number in found]),
        ):
            if b"".join(written) != whole:
                return [], []
            stops = [sum(map(len, written[: at + 1])) for at in range(len(written))]
            sides.append([(number, stop - len(token), stop) for number, token, stop in zip(ids, written, stops, strict=True)])
        return sides

    return tokens(text)


def _byte_level(token):
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [value for value in range(256) if value not in printable]
    return bytes(ord(char) if ord(char) < 256 else others[ord(char) - 256] for char in token)


def _piece(piece):
    return bytes([int(piece[3:5], 16)]) if len(piece) == 6 and piece.startswith("<0x") else piece.replace("▁", " ").encode()


def _expected(rows):
    told, met = [], Counter()
    for doc_id, text, *_ in rows:
        left, right = _plain_tokens(text)
        links = [(a, b) for a, start, stop in left for b, begin, end in right if start < end and begin < stop]
        cuts = [0, *sorted({stop for *_, stop in left} & {stop for *_, stop in right})]
        groups = [
            "|".join(",".join(str(number) for number, begin, _ in side if start <= begin < stop) for side in (left, right))
            for start, stop in zip(cuts, cuts[1:], strict=False)
        ]
        met.update(links)
        told.append((doc_id, len(left), len(right), len(groups), links, ";".join(groups)))
    highest = {}
    for (_, b), count in met.items():
        highest[b] = max(highest.get(b, 0), count)
    for doc_id, n_a, n_b, n_groups, links, groups in told:
        best = sum(met[link] == highest[link[1]] for link in links)
        digest = hashlib.sha256(groups.encode()).hexdigest() if groups else ""
        yield doc_id, n_a, n_b, n_groups, len(links), best, sum(map(met.__getitem__, links)), digest


def test_alignments_equal_a_plain_comparison(spark, write_documents, monkeypatch):
    monkeypatch.setattr(token_alignment, "BLOCK_CHARS", 400)  # several blocks, each of several parts
    monkeypatch.setattr(token_alignment, "ALIGNED_CHARS", 90)
    draw = random.Random(8)
    words = ["the", " the", "unbelievable", "  ", "\n", "日本語", "é", "😀", "1234", "<|endoftext|>", "<s>", "don't", "\x00", "Straße"]
    texts = ["".join(draw.choices(words, k=draw.randint(1, 25))) for _ in range(60)]
    texts += [None, "", " ", "a▁b", "<0x41>", "x" * 300, *texts[:5]]
    rows = [(at, text, None, None) for at, text in enumerate(texts)] + [(None, "no id", None, None), (3, "repeated id", None, None)]
    found = token_alignment.document_alignments(spark, write_documents(rows)).collect()
    assert Counter(map(tuple, found)) == Counter(_expected(rows))


def test_pointers_lead_to_the_last_token_of_a_long_group():
    import numpy as np

    # The left side cuts at odd places and the right side at even ones, so only the end is common.
    left, right = np.array([*range(1, 2000, 2), 2001]), np.array([*range(2, 2001, 2), 2001])
    labels = token_alignment.group_labels(left, right)
    assert set(labels[0]) == set(labels[1]) == {len(right) - 1}
