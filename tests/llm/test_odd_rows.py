"""Every operator gives each row a result, also for odd rows and for empty tables."""

import pytest

from shelfscope.llm import byte_bpe, language_id, line_dedup, mixing, quality_rules, repeated_spans, simhash, toxicity

JOBS = [
    byte_bpe.encoding_digests, language_id.document_languages, line_dedup.deduplicated_documents, mixing.document_mix,
    quality_rules.document_quality, repeated_spans.documents_without_repeats, simhash.document_groups, toxicity.document_toxicity,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_every_row_has_a_result(spark, write_documents, odd_rows, job):
    found = job(spark, write_documents(odd_rows, [(2, 1, 0), (4, 1, 1), (6, None, None)])).collect()
    assert sorted(str(row.doc_id) for row in found) == sorted(str(row[0]) for row in odd_rows)


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_an_empty_table_gives_an_empty_result(spark, write_documents, job):
    assert job(spark, write_documents([])).collect() == []
