"""Test token counts and token files against the reference tokenizer libraries."""

from __future__ import annotations

import io

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tablewright import TablewrightError
from tablewright.llm import arrays
from tablewright.llm.addressable_codes import (
    WIDTHS,
    Segment,
    TokenFile,
    write_token_file,
)
from tablewright.llm.pre_tokens import SharedTokenizer
from tablewright.llm.token_counts import count_tokens
from tablewright.llm.token_files import TokenCorpus, write_token_files
from tests.llm import brute_force
from tests.llm.corpus import (
    DOCS_SCHEMA,
    EDGE_CASE_ROWS,
    prose,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal

BYTES = "byte_bpe_50k.json"
PIECES = "piece_bpe_32k.model"
WORDS = "word_bpe_49k.json"
ROWS = [
    *((number * 37 % 50, prose(number, 60)) for number in range(50)),
    *EDGE_CASE_ROWS,
]
FRAGMENTS = [
    *"  \n\r\t\x1c\x85\xa0 　▁aé語1.\U0001f600",
    "'s",
    "the",
    "<|endoftext|>",
    "<s>",
]


@pytest.fixture(scope="module", params=[BYTES, PIECES, WORDS])
def tokenizer(request, spark):
    return request.param, SharedTokenizer(spark, request.param).open()


@settings(max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join), max_size=5)
)
def test_pre_token_encoding_matches_full_text_encoding(tokenizer, texts):
    name, loaded_tokenizer = tokenizer
    pre_tokens = loaded_tokenizer.split(pa.array(texts, pa.string()))
    ids, counts = loaded_tokenizer.encode(arrays.as_list(pre_tokens.vocabulary))
    ids_by_code = np.split(ids, np.cumsum(counts))
    for text, codes in zip(
        texts, np.split(pre_tokens.codes, np.cumsum(pre_tokens.counts))
    ):
        assert [
            id for code in codes for id in ids_by_code[code]
        ] == brute_force.encoder(name)(text)


def test_splits_text_only_for_supported_tokenizers(tokenizer):
    name, loaded_tokenizer = tokenizer
    assert loaded_tokenizer.split(pa.array(["a b c"])).counts.tolist() == [
        1 if name == WORDS else 3
    ]


@pytest.mark.parametrize(
    "name, max_broadcast", [(PIECES, 500), (PIECES, 0), (BYTES, 500_000)]
)
def test_token_counts_match_reference_library(frame, name, max_broadcast):
    counts = count_tokens(
        with_conflicting_columns(frame(DOCS_SCHEMA, *ROWS)), name, max_broadcast
    )
    assert_rows_equal(
        counts,
        [(doc_id, *brute_force.token_count(text, name)) for doc_id, text in ROWS],
    )


@pytest.mark.parametrize("widths", [WIDTHS, (32,), (1, 7, 8, 16), (5,) * 7])
def test_token_file_supports_random_access(widths):
    rng = np.random.default_rng(0)
    tokens = (rng.integers(0, 2**32, 3000) >> rng.integers(0, 33, 3000)).astype(
        np.uint32
    )
    parts = [tokens[:1024], np.zeros(70, np.uint32), tokens[:0], tokens[1024:]]
    segments = [
        Segment(pa.array([-1, None]), np.array([0, 0, len(part)]), part)
        for part in parts
    ]
    buffer = io.BytesIO()
    assert write_token_file(buffer, segments, widths) == (8, 3070)
    token_file = TokenFile(pa.BufferReader(buffer.getvalue()))
    assert [token_file[pos] for pos in range(len(token_file))] == np.concatenate(
        parts
    ).tolist()
    for expected, actual in zip(segments, token_file.segments(), strict=True):
        assert [part.tolist() for part in actual] == [
            part.tolist() for part in expected
        ]
    with pytest.raises(IndexError):
        token_file[len(token_file)]


def test_token_files_contain_all_documents_sorted_by_id(spark, frame, tmp_path):
    docs = with_conflicting_columns(frame(DOCS_SCHEMA, *ROWS))
    write_token_files(docs, str(tmp_path / "a folder"), BYTES, end_id=2)
    # A partial file from a failed task attempt is not in the manifest, so it must be ignored.
    (tmp_path / "a folder" / "part-00000000-lost.dac").write_bytes(b"half written")
    corpus = TokenCorpus(spark, str(tmp_path / "a folder"))
    sorted_rows = sorted(
        ROWS, key=lambda row: (row[0] is not None, row[0] or 0, row[1] or "")
    )
    assert_rows_equal(
        corpus.documents(), brute_force.token_digests(sorted_rows, BYTES, 2)
    )

    ids = [
        id for _, text in sorted_rows for id in [*brute_force.encoder(BYTES)(text), 2]
    ]
    decoded = corpus.documents(with_ids=True).orderBy("start").collect()
    assert [id for row in decoded for id in row.ids] == ids
    expected = [
        *list(enumerate(ids))[::211],
        (len(ids), None),
        (-1, None),
        (None, None),
    ]
    assert_rows_equal(
        corpus.tokens_at(frame("position long, ignored long", *expected)), expected
    )
    with pytest.raises(TablewrightError, match="already holds"):
        write_token_files(docs, str(tmp_path / "a folder"), BYTES, end_id=2)


def test_preserves_input_order_when_sort_is_disabled(frame, tmp_path):
    corpus = write_token_files(
        frame(DOCS_SCHEMA, *ROWS), str(tmp_path), PIECES, end_id=2, sort=False
    )
    assert len(corpus.files) > 1
    assert_rows_equal(corpus.documents(), brute_force.token_digests(ROWS, PIECES, 2))


def test_empty_table_returns_no_tokens(frame, tmp_path):
    assert count_tokens(frame(DOCS_SCHEMA), PIECES).count() == 0
    assert (
        write_token_files(frame(DOCS_SCHEMA), str(tmp_path), BYTES, 2)
        .documents()
        .count()
        == 0
    )
