from __future__ import annotations

import json
from functools import cache, partial
from random import Random

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rallylog.llm import tokens
from rallylog.llm.corpus import resolve_tokenizer_path
from rallylog.llm.streaming_bpe import (
    Decoder,
    Encoder,
    decode_ids,
    encode_texts,
    compute_lookahead_bound,
)
from tests.llm import samples
from tests.support import make_df

# Fragments that exercise byte-level token boundaries, plus letters recently added to Unicode.
TEXT_FRAGMENTS = [
    *" \n\t\r'.,!|<>aes1²é字😀 \u0085  　\x1ć\U00010940\U000323b0",
    *(
        "'ll",
        "'re",
        "'s",
        "  ",
        "the",
        "<|endoftext|>",
        "<|endof",
        "text|>",
        " " * 20,
        "'" * 20,
    ),
]
tricky_texts = (
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=60).map("".join) | st.text()
)
thorough_settings = settings(max_examples=500, deadline=None, database=None)


@cache
def definition() -> str:
    return resolve_tokenizer_path().read_text(encoding="utf-8")


@cache
def machines() -> tuple[Encoder, Decoder]:
    return Encoder(definition()), Decoder(definition())


def encode_in_chunks(encoder: Encoder, text: str, chunk_size: int) -> list[int]:
    ids = []
    for start in range(0, len(text), chunk_size):
        ids += encoder.feed(text[start : start + chunk_size])
        assert encoder.buffered < 300
    return ids + encoder.finish()


@thorough_settings
@given(tricky_texts, st.integers(1, 40))
def test_encoding_matches_reference_for_any_chunk_size(text, chunk_size):
    assert encode_in_chunks(machines()[0], text, chunk_size) == samples.library_ids(
        text
    )


@pytest.mark.parametrize(
    "alphabet", ["a", "ÃÂ", "etaoinshr", "-=", " \n", "0123456789", "字的一"]
)
def test_buffer_stays_bounded_for_very_long_words(alphabet):
    text = alphabet * 300 + "".join(Random(0).choices(alphabet, k=5000))
    assert (
        encode_in_chunks(machines()[0], text, 97)
        == machines()[0].encode(text)
        == samples.library_ids(text)
    )


@pytest.mark.parametrize("seed", range(30))
def test_lookahead_bound_is_sufficient_for_random_merges(seed):
    rng = Random(seed)
    config = json.loads(definition())
    vocab = list("abc")
    merges = []
    while len(merges) < 12:
        pair = rng.choices(vocab[: 3 + len(merges) // 3], k=2)
        if "".join(pair) not in vocab:
            vocab.append("".join(pair))
            merges.append(pair)
    symbols = [token for token in config["model"]["vocab"] if len(token) == 1] + vocab[
        3:
    ]
    config["model"] |= {
        "vocab": {token: token_id for token_id, token in enumerate(symbols)},
        "merges": merges,
    }
    tokenizer_json = json.dumps(config | {"added_tokens": []})
    text = "".join(rng.choices("abc", k=1500))
    assert (
        encode_in_chunks(Encoder(tokenizer_json), text, 1)
        == Tokenizer.from_str(tokenizer_json).encode(text).ids
    )


def test_lookahead_bound_accounts_for_merge_chains():
    assert compute_lookahead_bound(["de", "cd", "bc", "ab"]) == 4
    assert compute_lookahead_bound(["ab", "bc", "cd", "de"]) == 1
    with pytest.raises(ValueError, match="listed before"):
        compute_lookahead_bound([("ab", "a"), ("a", "b")])


@thorough_settings
@given(
    st.lists(
        st.integers(90, 260) | st.integers(0, 50_300) | st.just(50_256), max_size=30
    )
)
def test_streaming_decode_matches_reference(ids):
    decoded = "".join(machines()[1].stream([token_id] for token_id in ids))
    assert decoded == samples.library_tokenizer().decode(ids, skip_special_tokens=False)


@thorough_settings
@given(st.lists(tricky_texts | st.none(), min_size=1, max_size=4))
def test_per_word_encoding_matches_full_text_encoding(texts):
    ids = tokens.encode_documents(definition(), pa.array(texts, pa.string()), end_id=7)
    assert [row.tolist() for row in ids] == [
        [*samples.library_ids(text), 7] for text in texts
    ]


def test_invalid_utf8_is_encoded_as_replacement_characters():
    # The invalid UTF-8 input is synthetic test data.
    ids = tokens.encode_documents(
        definition(), pa.array([b"fresh \xff words here"]), end_id=7
    )
    assert ids.values.tolist() == [*samples.library_ids("fresh \ufffd words here"), 7]


def test_word_cache_size_is_bounded(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_BYTES", 2000)
    encode_words = partial(
        tokens.encode_each, lambda words: list(map(samples.library_ids, words))
    )
    cached_encoder = tokens.WordCache(encode_words, [])
    for text in (
        samples.generate_text(0, 500),
        "x" * 5000,
        samples.generate_text(1, 500),
        samples.generate_text(0, 500),
    ):
        assert cached_encoder(pa.array([text])).values.tolist() == samples.library_ids(
            text
        )
        assert len(cached_encoder._words) < 100


def test_non_byte_level_tokenizer_falls_back_to_full_text_encoding():
    tokenizer_json = (
        resolve_tokenizer_path()
        .with_name("word_bpe_49k.json")
        .read_text(encoding="utf-8")
    )
    expected = (
        Tokenizer.from_str(tokenizer_json)
        .encode("It's  done, OK", add_special_tokens=False)
        .ids
    )
    assert tokens.encode_documents(
        tokenizer_json, pa.array(["It's  done, OK"]), 0
    ).values.tolist() == [*expected, 0]
    with pytest.raises(ValueError, match="byte-level"):
        Encoder(tokenizer_json)


def test_round_trips_edge_case_rows(spark):
    docs_df = samples.with_edge_case_columns(
        samples.make_documents_df(spark, samples.make_edge_case_rows()),
        "ids",
        "decoded",
    )
    result_df = decode_ids(
        encode_texts(docs_df, resolve_tokenizer_path()), resolve_tokenizer_path()
    )
    samples.assert_edge_case_columns_preserved(result_df)
    assert [(row.doc_id, row.ids, row.decoded) for row in result_df.collect()] == [
        (doc_id, samples.library_ids(text), text or "")
        for doc_id, text in samples.make_edge_case_rows()
    ]
    assert (
        decode_ids(
            encode_texts(docs_df.limit(0), resolve_tokenizer_path()),
            resolve_tokenizer_path(),
        ).collect()
        == []
    )


def test_decode_skips_null_and_unknown_ids(spark):
    ids_df = make_df(spark, [(None,), ([64, None, -5, 10**9, 65],)], "ids array<int>")
    assert [
        row.decoded for row in decode_ids(ids_df, resolve_tokenizer_path()).collect()
    ] == ["", "ab"]
