"""Test BPE token counting, encoding and decoding against the tokenizers library."""

import random
import struct

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from millrace.errors import SettingsError
from millrace.llm.bpe_codec import build_lexicon, decode, encode
from millrace.llm.byte_pairs import BatchMerger, load_vocabulary, pretokenize
from millrace.llm.ragged import Ragged
from millrace.llm.token_counts import count_tokens
from millrace.llm.transducer import Transducer
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_docs_df,
    collect_sorted_by_id,
    preserves_input_columns,
    generate_prose,
    make_ragged_texts,
    with_conflicting_columns,
)
from tests.support.builders import make_df

SPECIAL_TOKEN = "<|endoftext|>"
FRAGMENTS = [*"'stmdrevlS  \n\t\xa0\x85\x1c1²é.😀中", "'ll", "'re", "'ve", "aaaa"]
TEXTS = [
    *EDGE_CASE_TEXTS,
    f"a {SPECIAL_TOKEN}{SPECIAL_TOKEN}'s  {SPECIAL_TOKEN} b<|endof",
    "text|> it's we'll 'tis ''s\n'd I'M",
    "ab" * 40_000 + " " * 5000 + "=" * 999,
    generate_prose(0, 200_000, "bb"),
    *[generate_prose(seed, lang=lang) for seed in range(3) for lang in ("aa", "dd")],
]


def reference_token_ids(tokenizer, texts) -> list[list[int]]:
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(
            [text or "" for text in texts], add_special_tokens=False
        )
    ]


def assert_pretokenization_matches_library(tokenizer, texts):
    words, _ = pretokenize(make_ragged_texts(texts), [])
    pretokens = (
        text[start:stop]
        for text in texts
        for _, (start, stop) in tokenizer.pre_tokenizer.pre_tokenize_str(text)
    )
    assert words.to_bytes().to_pylist() == [pretoken.encode() for pretoken in pretokens]


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_pretokenization_matches_library(tokenizer, texts):
    assert_pretokenization_matches_library(tokenizer, texts)


def test_character_classes_match_library_across_unicode_planes(tokenizer):
    characters = [
        chr(code_point)
        for code_point in range(0x34000)
        if not 0xD800 <= code_point < 0xE000
    ]
    chunks = [
        "".join(characters[start : start + 64])
        for start in range(0, len(characters), 64)
    ]
    assert_pretokenization_matches_library(
        tokenizer, [f"a{chunk}1" for chunk in chunks]
    )


def test_batch_merge_matches_heap_merge(vocabulary):
    rng = random.Random(0)
    words = [
        bytes(rng.choices(alphabet, k=rng.randint(1, 40)))
        for alphabet in (b"a", b"the ", b"=-") * 300
    ]
    words += [rng.randbytes(9) for _ in range(200)]
    heap_results = [vocabulary.merge(word) for word in words]
    batch_ids = (
        BatchMerger(vocabulary).ids(Ragged.of(words, np.uint8)).to_lists().to_pylist()
    )
    assert batch_ids == [
        [symbol for symbol in symbols if symbol >= 0] for symbols, _ in heap_results
    ]
    assert [*map(len, batch_ids)] == [
        len(word) - merges
        for word, (_, merges) in zip(words, heap_results, strict=True)
    ]


def test_token_counts_match_library(spark, tokenizer, vocabulary):
    docs = make_docs_df(TEXTS)
    result = count_tokens(docs.union(docs.where("doc_id = 3")), vocabulary)
    texts = TEXTS[:4] + TEXTS[3:]
    expected = zip(
        [len((text or "").encode()) for text in texts],
        map(len, reference_token_ids(tokenizer, texts)),
        strict=True,
    )
    assert collect_sorted_by_id(result, "n_bytes", "n_tokens") == list(expected)


@pytest.mark.parametrize(("max_words", "packed"), [(0, False), (2000, True)])
def test_token_ids_match_library_and_round_trip(
    spark, tokenizer, vocabulary, max_words, packed
):
    docs = make_docs_df(TEXTS)
    result = decode(
        encode(
            docs, build_lexicon(docs, vocabulary, max_words=max_words), packed=packed
        ),
        vocabulary,
    )
    ids = [
        struct.pack(f"<{len(ids)}I", *ids) if packed else ids
        for ids in reference_token_ids(tokenizer, TEXTS)
    ]
    assert collect_sorted_by_id(result, "token_ids", "decoded") == list(
        zip(ids, [text or "" for text in TEXTS], strict=True)
    )


def test_decoding_arbitrary_ids_matches_library(spark, tokenizer, vocabulary):
    rng = random.Random(0)
    sequences = [rng.choices([*range(256), 50256, 60000], k=6) for _ in range(300)]
    df = make_df(
        "n long, token_ids array<int>",
        enumerate([*sequences, None, [], [None, 64, -1]]),
    )
    expected = tokenizer.decode_batch(sequences, skip_special_tokens=False) + [
        "",
        "",
        "a",
    ]
    assert collect_sorted_by_id(decode(df, vocabulary), "decoded") == expected


def test_handles_conflicting_columns_and_empty_input(spark, vocabulary):
    docs = with_conflicting_columns(make_docs_df(["a b a b"] * 2))
    empty_df = make_docs_df([])
    for result in (
        count_tokens(docs, vocabulary),
        encode(docs, build_lexicon(docs, vocabulary)),
    ):
        assert preserves_input_columns(result, "n_tokens") and collect_sorted_by_id(
            result, "n_tokens"
        ) == [4, 4]
    assert count_tokens(empty_df, vocabulary).collect() == []
    assert (
        decode(
            encode(empty_df, build_lexicon(empty_df, vocabulary)), vocabulary
        ).collect()
        == []
    )


def test_rejects_non_byte_level_tokenizer(tokenizer_dir):
    with pytest.raises(SettingsError, match="byte-level"):
        load_vocabulary(tokenizer_dir / "word_bpe_49k.json")


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text("ab\0", max_size=4), st.lists(st.integers(0, 2), max_size=3).map(tuple)
    )
)
def test_memory_mapped_transducer_matches_lexicon(tmp_path_factory, lexicon):
    path = tmp_path_factory.mktemp("lexicon") / "words.bin"
    path.write_bytes(
        Transducer.compile(
            {word.encode(): ids for word, ids in lexicon.items()}
        ).to_bytes()
    )
    words = [*lexicon, "", "a", "ab", "abba\0", "c"]
    is_known, ids = Transducer.memory_mapped(str(path)).translate(
        make_ragged_texts(words)
    )
    assert is_known.tolist() == [word in lexicon for word in words]
    assert ids.to_lists().to_pylist() == [list(lexicon.get(word, ())) for word in words]


def test_transducer_shares_suffix_states():
    stems = {b"walk": 1, b"jump": 2, b"rest": 3}
    base_lexicon = {stem: (token_id,) for stem, token_id in stems.items()}
    inflected_lexicon = base_lexicon | {
        stem + b"ing": (token_id, 9) for stem, token_id in stems.items()
    }
    assert (
        len(Transducer.compile(inflected_lexicon).keys)
        == len(Transducer.compile(base_lexicon).keys) + len("ing") + 1
    )
