"""Memory of the encoder while it replays the merges of many words."""

import itertools
import string
import tracemalloc

from shelfscope.llm.byte_bpe import MergeReplay, TextEncoder


def small_vocabulary():
    letters = string.ascii_lowercase.encode()
    tokens = [bytes([value]) for value in range(256)] + [bytes(pair) for pair in itertools.product(letters, repeat=2)]
    return {token: rank for rank, token in enumerate(tokens)}


def test_replaying_many_words_takes_a_bounded_memory_for_each_byte():
    words = [bytes(word) * 4 for word in itertools.islice(itertools.product(string.ascii_lowercase.encode(), repeat=4), 60_000)]
    replay = MergeReplay(small_vocabulary())
    tracemalloc.start()
    try:
        replay.encode_words(words)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 60 * sum(map(len, words))


def test_a_word_that_stands_alone_is_remembered_once():
    encoder = TextEncoder(small_vocabulary())
    assert encoder.encode(["abcd abcd, abcd"]) == [encoder.replay.encode_words([b"abcd"])[0] + b"".join(encoder.replay.encode_words([b" abcd", b",", b" abcd"]))]
    assert sorted(encoder.encoded) == [" abcd", " abcd,", ",", "abcd"]
