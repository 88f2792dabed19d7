"""Test BPE encoding and decoding against the tokenizers library."""

import hashlib
import os
import random
from dataclasses import replace
from pathlib import Path

import pytest
from tokenizers import Tokenizer

from hearthline.errors import InputError
from hearthline.llm import bpe, jobs
from tests.llm.texts import EDGE_CASE_ROWS, collect_by_id, make_documents_df

pytestmark = pytest.mark.skipif(
    "TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set"
)


@pytest.fixture(scope="module")
def library() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], jobs.TOKENIZER_FILE))
    )


@pytest.fixture(scope="module")
def tokenizer() -> bpe.ByteBpe:
    return jobs.load_tokenizer()


def test_encode_matches_library_on_edge_cases(spark, library, tokenizer):
    rng = random.Random(1)
    parts = [
        "a",
        "aa",
        " ",
        "  ",
        "\n",
        "\r",
        "\x1c",
        "\x85",
        "\xa0",
        "'s",
        "'LL",
        "12",
        "½",
        "é",
        "語",
        "🙂",
        "!",
    ]
    texts = [
        "".join(rng.choices([*parts, "<|endoftext|>", "<|endof"], k=40))
        for _ in range(300)
    ]
    texts += ["a" * 50_001, " " * 999 + "x", "=" * 4_097]
    characters = [
        chr(code_point)
        for code_point in range(0, 0x40000, 3)
        if not 0xD800 <= code_point < 0xE000
    ]
    texts += [
        "'s ".join(characters[start : start + 500])
        for start in range(0, len(characters), 500)
    ]
    encoded = collect_by_id(
        bpe.encode(
            make_documents_df(spark, dict(enumerate(texts))), tokenizer, round_trip=True
        )
    )
    for doc_id, expected in enumerate(
        library.encode_batch(texts, add_special_tokens=False)
    ):
        assert encoded[doc_id].token_ids == expected.ids
        assert encoded[doc_id].decoded == texts[doc_id]


def test_added_token_can_contain_space(spark, library, tokenizer):
    extended_tokenizer = replace(tokenizer, added={"<next page>": 50_256})
    (row,) = bpe.encode(
        make_documents_df(spark, {1: "one<next page> two"}), extended_tokenizer
    ).collect()
    assert (
        row.token_ids
        == library.encode("one<|endoftext|> two", add_special_tokens=False).ids
    )


def test_added_token_does_not_span_documents(spark, library, tokenizer):
    texts = ["one<|endof", "text|> two"]
    encoded = bpe.encode(
        make_documents_df(spark, dict(enumerate(texts))).coalesce(1), tokenizer
    ).collect()
    assert [row.token_ids for row in encoded] == [
        library.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_batch_of_empty_and_null_texts_produces_no_tokens(spark, tokenizer):
    encoded_df = bpe.encode(
        make_documents_df(spark, {1: "", 2: None}), tokenizer, round_trip=True
    )
    assert encoded_df.collect() == [(1, [], ""), (2, [], "")]


def test_decode_matches_library_on_arbitrary_ids(spark, library, tokenizer):
    rng = random.Random(2)
    id_lists = [
        [
            rng.choice([rng.randrange(256), rng.randrange(50_300), 50_256])
            for _ in range(20)
        ]
        for _ in range(200)
    ]
    df = spark.createDataFrame(
        [*enumerate(id_lists), (-1, None), (-2, [None, -5])],
        "doc_id long, token_ids array<int>",
    )
    decoded = {
        doc_id: row.text
        for doc_id, row in collect_by_id(bpe.decode(df, tokenizer)).items()
    }
    assert decoded == dict(
        enumerate(library.decode_batch(id_lists, skip_special_tokens=False))
    ) | {-1: "", -2: ""}


def test_round_trip_handles_edge_cases_and_empty_input(odd_docs, no_docs, tokenizer):
    decoded = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer).collect()
    assert [tuple(row) for row in decoded] == [
        (doc_id, text or "") for doc_id, text, _ in EDGE_CASE_ROWS
    ]
    assert bpe.encode(no_docs, tokenizer, round_trip=True).collect() == []


def test_job_reports_token_counts_and_digests(spark, sample_dir, library):
    report = collect_by_id(jobs.token_round_trip(spark, sample_dir))
    for doc in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = library.encode(doc.text, add_special_tokens=False).ids
        digests = [
            hashlib.sha256(text.encode()).hexdigest()
            for text in (",".join(map(str, ids)), doc.text)
        ]
        assert report[doc.doc_id] == (doc.doc_id, len(ids), *digests)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(InputError, match="byte-level"):
        bpe.read_tokenizer(Path(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
