"""Every exact operator gives an empty result, with its usual columns, for an empty table."""

import pytest

from folio.llm import bpe, credentials, line_dedup, near_duplicates, quality_rules, simhash


@pytest.mark.parametrize("operator", [
    lambda docs: bpe.encode_documents(docs, bpe.read_vocabulary()), credentials.find_credentials,
    line_dedup.drop_repeated_lines, near_duplicates.group_near_duplicates,
    near_duplicates.keep_one_of_each_group, quality_rules.text_statistics, simhash.fingerprint_documents,
])
def test_empty_table(operator, no_docs):
    found = operator(no_docs)
    assert found.count() == 0 and len(found.columns) > 1
