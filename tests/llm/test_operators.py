"""The corpus operators against plain versions of what they compute."""

import hashlib
import html
import os
import random
import re
import subprocess
import sys
from collections import Counter

import numpy as np
import tiktoken
import xxhash

from shelfscope.llm import byte_bpe, html_text, language_id, line_dedup, mixing, quality_rules, repeated_spans, simhash, toxicity
from shelfscope.llm.tables import drawn


def test_encoding_equals_the_tokenizer_library(spark, write_documents, odd_rows):
    ranks = byte_bpe.vocabulary()
    library = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    draw = random.Random(1)
    texts = ["".join(draw.choices("ab the'\n\t  \r　é1?😀ßaaaa\x1c\x85", k=draw.randint(0, 60))) for _ in range(2000)]
    rows = [*odd_rows, *((100 + at, text, None, None) for at, text in enumerate(texts))]
    found = {(row.doc_id, row.n_tokens, row.ids_sha256, row.decoded_sha256) for row in byte_bpe.encoding_digests(spark, write_documents(rows)).collect()}
    for doc_id, text, *_ in rows:
        ids = np.array(library.encode_ordinary(text or ""), "<u4")
        digests = [hashlib.sha256(data).hexdigest() for data in (ids.tobytes(), (text or "").encode())]
        assert (doc_id, len(ids), *digests) in found


def _without_repeats(texts, length):
    strings = Counter(text[at : at + length] for text in texts for at in range(len(text) - length + 1))
    for text in texts:
        gone = {at + step for at in range(len(text) - length + 1) if strings[text[at : at + length]] > 1 for step in range(length)}
        yield bytes(byte for at, byte in enumerate(text) if at not in gone), len(gone), sum(at - 1 not in gone for at in gone)


def test_repeated_strings_are_removed(spark):
    draw = random.Random(2)
    shared = ["".join(draw.choices("abcdefgh ", k=300)) for _ in range(4)]
    parts = [*shared, *(part[40:260] for part in shared), "ab" * 90]
    texts = ["".join(draw.choice(parts) + "".join(draw.choices("xyz", k=draw.randint(0, 50))) for _ in range(draw.randint(0, 4))) for _ in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    expected = list(_without_repeats([text.encode() for text in texts], 100))
    for most_in_set in (4000, 2):  # also with all sets but the smallest cut into single strings
        found = repeated_spans.remove_repeated(docs, 100, most_in_set).orderBy("doc_id").collect()
        assert [(bytes(row.kept), row.n_removed, row.n_spans) for row in found] == expected


def test_match_lengths_of_the_compressed_index():
    draw = random.Random(3)
    for _ in range(100):
        texts = ["".join(draw.choices("ab", k=draw.randint(5, 40))).encode() for _ in range(draw.randint(1, 6))]
        strings = Counter(text[at : at + 5] for text in texts for at in range(len(text) - 4))
        for text, runs in zip(texts, repeated_spans.repeated_starts(texts, [1] * len(texts), 5), strict=True):
            starts = {at for first, stop in runs for at in range(first, stop)}
            assert starts == {at for at in range(len(text) - 4) if strings[text[at : at + 5]] > 1}


def test_fingerprints_and_groups_equal_a_plain_search(spark, write_documents, odd_rows):
    draw = random.Random(4)
    words = [f"w{number}" for number in range(40)]
    rows = list(odd_rows)
    for number in range(60):
        text = draw.choices(words, k=draw.randint(1, 300))
        for copy in range(3):
            rows.append((1000 + 3 * number + copy, " ".join(text), None, None))
            text[draw.randrange(len(text))] = draw.choice(words)

    def fingerprint(text):
        found = (text or "").encode().lower().split()
        runs = [b" ".join(found[at : at + 4]) for at in range(max(1, len(found) - 3))] if found else []
        hashes = [xxhash.xxh64_intdigest(run, 42) for run in runs]
        return sum(1 << bit for bit in range(64) if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes))

    prints = {fingerprint(text) for _, text, *_ in rows}
    group = {one: {one} for one in prints}
    for one in prints:
        for other in prints:
            if (one ^ other).bit_count() <= 4 and group[one] is not group[other]:
                group[one] |= group[other]
                for member in group[other]:
                    group[member] = group[one]
    ids = {}
    for doc_id, text, *_ in rows:
        if doc_id is not None:
            name = min(group[fingerprint(text)])
            ids[name] = min(ids.get(name, doc_id), doc_id)
    expected = Counter((doc_id, f"{fingerprint(text):016x}", ids.get(min(group[fingerprint(text)]))) for doc_id, text, *_ in rows)
    assert Counter(map(tuple, simhash.document_groups(spark, write_documents(rows)).collect())) == expected


def test_quality_counts_equal_a_plain_count(spark, write_documents, odd_rows):
    draw = random.Random(5)
    texts = ["".join(draw.choices(["a ", "b ", "c\n", "# ", "a b c d e f g h i "], k=draw.randint(0, 60))) for _ in range(100)]
    rows = [*odd_rows, *((100 + at, text, "en", None) for at, text in enumerate(texts))]
    expected = Counter()
    for doc_id, text, *_ in rows:
        text = text or ""
        words = re.findall(quality_rules.WORD, text)
        lines = [line for line in text.split("\n") if re.search(quality_rules.WORD, line)]
        runs = Counter(tuple(words[at : at + 8]) for at in range(len(words) - 7))
        again = {at + step for at in range(len(words) - 7) if runs[tuple(words[at : at + 8])] > 1 for step in range(8)}
        failed = len(words) < 20 or 100 * len(again) > 30 * len(words)
        expected[doc_id, len(words), sum(map(len, words)), sum(map(text.count, "#*$%&|<>")), len(lines) - len(set(lines)), len(again), failed] += 1
    found = quality_rules.document_quality(spark, write_documents(rows)).drop("kept", "character_distance", "word_distance")
    assert Counter(map(tuple, found.collect())) == expected


def test_texts_without_common_words_are_not_kept(spark, write_documents):
    # Made-up languages: the same rare words between common words of their own.
    draw = random.Random(7)
    common = {lang: [f"{lang}{number}" for number in range(200)] for lang in ("en", "fr")}
    chances = [1 / (number + 3) for number in range(200)]

    def text(lang, size):
        return " ".join(draw.choices(common[lang], chances)[0] if draw.random() < 0.5 else f"rare{draw.randrange(10**6)}" for _ in range(size))

    rows = [(at, text(lang, draw.randint(70, 250)), lang, None) for at, lang in enumerate(["en", "fr"] * 150)]
    rows += [(1000 + at, " ".join(f"rare{draw.randrange(10**6)}" for _ in range(size)), "en", None) for at, size in enumerate((70, 120, 240))]
    rows += [(2000 + at, text("fr", size), "en", None) for at, size in enumerate((70, 120, 240))]
    kept = {row.doc_id: row.kept for row in quality_rules.document_quality(spark, write_documents(rows)).collect()}
    assert not any(kept[doc_id] for doc_id in kept if doc_id >= 1000)
    assert np.mean([kept[doc_id] for doc_id in kept if doc_id < 1000]) > 0.95


def test_a_mix_meets_its_targets(spark, write_documents):
    draw = random.Random(6)
    rows = [(at, "w " * draw.randint(0, 30), None, draw.choice(["a", "a", "a", "a", "b", "c", None])) for at in range(3000)]
    found = mixing.document_mix(spark, write_documents(rows)).collect()
    targets = {row.source_size: row.target for row in found}
    total = sum(row.size for row in found)
    assert abs(sum(targets.values()) - 1.5 * total) < 1e-6 * total
    for size, target in targets.items():
        assert target <= 2 * size + 1e-6
        assert abs(sum(row.taken for row in found if row.source_size == size) - target) <= 60
    assert all(row.taken in (0, row.size, 2 * row.size) for row in found)


def test_repeated_passages_keep_their_first_place(spark, write_documents):
    shared = "".join(f"line {number} of a passage that several documents hold\n" for number in range(40))
    rows = [(1, "first\n" + shared + "end one", None, None), (2, "other\nlines\n" + shared + "end two", None, None), (3, "alone", None, None)]
    found = {row.doc_id: row for row in line_dedup.deduplicated_documents(spark, write_documents(rows)).collect()}
    assert found[1].text == rows[0][1] and found[3].text == "alone"
    assert len(found[2].text) < len(rows[1][1]) / 2 and found[2].text.startswith("other")


def test_short_passages_are_found_whole(spark, write_documents):
    passages = {size: "".join(f"line {at} of a passage of {size} lines that stands in two texts\n" for at in range(size)) for size in range(2, 11)}
    rows = [(size, f"start {size}\n{passage}end {size}", None, None) for size, passage in passages.items()]
    rows += [(100 + size, f"other start {size}\n{passage}other end {size}", None, None) for size, passage in passages.items()]
    rows += [(200, "the same line of forty characters or so\n" * 5 + "end", None, None), (201, "Jo\nSales\nbye", None, None), (202, "Jo\nSales\nhi", None, None)]
    found = {row.doc_id: (row.text, row.n_removed) for row in line_dedup.deduplicated_documents(spark, write_documents(rows)).collect()}
    for size in passages:
        assert found[size] == (rows[size - 2][1], 0)
        assert found[100 + size] == (f"other start {size}\nother end {size}", 1)
    assert found[200] == ("the same line of forty characters or so\n" * 2 + "end", 1)
    assert found[201][0] == "Jo\nSales\nbye" and found[202][0] == "Jo\nSales\nhi"


def test_main_text_of_a_page(spark):
    page = (
        "<html><head><title>t</title><script>var a='</p>';</script></head><body><nav><a>menu</a></nav><div class='site-header'>h</div>"
        "<div><p>Same slogan</p></div><article><h1>Title {0}</h1><p>One &amp;\n two<b>three</b> {0}<p>Last {0}<br>line</article>"
        "<div id=comments><p>me too</p></div><footer>f</footer>"
    )
    rows = [(at, f"http://a.example/{at}", page.format(at)) for at in range(40)] + [(98, None, None), (99, "x", "plain < text")]
    found = {row.row.id: row.text for row in html_text.extract(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == {at: f"Title {at} One & twothree {at} Last {at} line" for at in range(40)} | {98: "", 99: "plain < text"}
    assert html_text.blocks(None) == [] and html.unescape("&amp;") == "&"


def test_copies_of_a_page_do_not_make_its_text_unimportant(spark):
    page = "<body><p class=slogan>Same slogan</p><div><h1>Title {0}</h1><p>Text {0}</p></div>"
    rows = [(at, f"http://a.example/{at}", page.format(max(at, 270))) for at in range(300)]
    found = {row.row.id: row.text for row in html_text.extract(spark.createDataFrame(rows, "id long, url string, html string")).collect()}
    assert found == {at: f"Title {max(at, 270)} Text {max(at, 270)}" for at in range(300)}


def test_class_names_do_not_remove_the_main_text():
    def text(page):
        return " ".join(block.text for block in html_text.without_named_branches(html_text.blocks(page)))

    assert text("<body class='page right-sidebar'><p>The article</p><div class=sidebar>links</div>") == "The article"
    assert text("<div class='post has-comments'><p>The whole article</p><div id=comments>me too</div></div>") == "The whole article"
    assert text("<p>Some words <span class=share>share this</span> in a line</p>") == "Some words in a line"
    assert text("<article class='post has-comments'><p>Text</p></article><div class=related>more</div>") == "Text"
    assert text("<main>Short</main><div id=comments><article class=comment>a much longer comment</article></div>") == "Short"


def test_held_out_labels_and_languages_are_told(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    labels = {row.doc_id: row.toxic for row in spark.read.parquet(f"{folder}/labels.parquet").collect()}
    scored = [row for row in toxicity.document_toxicity(spark, folder).collect() if row.held_out and labels.get(row.doc_id) is not None]
    assert np.mean([row.predicted == labels[row.doc_id] for row in scored]) > 0.97
    languages = {row.doc_id: row.lang for row in spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "lang").collect()}
    told = [row for row in language_id.document_languages(spark, folder).collect() if row.held_out and languages[row.doc_id]]
    assert np.mean([row.lang_pred == languages[row.doc_id] for row in told]) > 0.97


def test_rare_languages_are_learned(spark):
    # Made-up texts: one language with many, one with few.
    rows = [(at, f"the text number {at} of many", "en") for at in range(3000)] + [(5000 + at, f"texte rare {at}", "fr") for at in range(8)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    assert language_id.train_on_documents(docs, train_rows=30).languages == ["en", "fr"]


def test_word_totals_sum_over_every_segmentation():
    pieces = {"a": 1, "ab": 2, "b": 3, "aba": 4, "ba": 5}
    probabilities = np.array([[0.01, 0.3, 0.2, 0.1, 0.05, 0.04], [0.02, 0.1, 0.1, 0.2, 0.3, 0.01]])

    def cuts(word: str) -> list[list[int]]:
        if not word:
            return [[]]
        known = [(stop, pieces.get(word[:stop], 0 if stop == 1 else None)) for stop in range(1, len(word) + 1)]
        return [[piece, *rest] for stop, piece in known if piece is not None for rest in cuts(word[stop:])]

    words = ["a", "abab", "xaba\0ab", "日本", "babaabab"]
    lattice = language_id.Lattice(words, language_id.PieceTree(pieces))
    expected = np.zeros(6)
    for word, totals in zip(words, np.exp(lattice.log_totals(probabilities)), strict=True):
        chances = [probabilities[:, cut].prod(axis=1) for cut in cuts(word)]
        assert np.allclose(totals, sum(chances))
        for cut, chance in zip(cuts(word), chances, strict=True):
            np.add.at(expected, cut, 2 * chance[0] / totals[0])
    assert np.allclose(lattice.expected(probabilities[0], np.full(len(words), 2)), expected)


def test_encoding_different_words_needs_little_memory(tmp_path):
    """A text of 8 MB in which no word occurs twice; the process must stay below 450 MB."""
    program = tmp_path / "encode.py"
    program.write_text(
        "import itertools, re\n"
        "from shelfscope.llm import byte_bpe\n"
        "text = ' '.join(map(''.join, itertools.islice(itertools.product('etaoinshrdlu', repeat=6), 1_150_000)))\n"
        "ranks = byte_bpe.vocabulary()\n"
        "[ids] = byte_bpe.TextEncoder(ranks).encode([text])\n"
        "print(int(re.search(r'VmHWM:\\s+(\\d+)', open('/proc/self/status').read())[1]) // 1024)\n"
        "tokens = {rank: token for token, rank in ranks.items()}\n"
        "assert b''.join(map(tokens.__getitem__, memoryview(ids).cast('I'))) == text.encode()\n"
    )
    root = os.path.dirname(os.path.dirname(byte_bpe.__file__))
    env = os.environ | {"PYTHONPATH": os.path.dirname(root)}
    done = subprocess.run([sys.executable, program], env=env, capture_output=True, text=True, check=True)
    assert int(done.stdout) < 450


def test_a_share_below_one_in_a_million_still_draws_rows(spark):
    rows = spark.range(4_000_000)
    assert 0 < rows.filter(drawn("id", 5e-6)).count() < 60 and rows.filter(~drawn("id", 1.0)).count() == 0
