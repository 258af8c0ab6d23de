from functools import cache

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, pre_tokenizers

from ratecast.errors import RatecastError
from ratecast.llm import tokenizing
from ratecast.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tests.llm import brute_force, samples

# Snippets that exercise the tokenizers' boundary rules.
EDGE_CASE_SNIPPETS = [*"aZ9 \n\t\r'.,!<|>=?é\x1c\x7f\x85\xa0̸́   　Σİ😀", "'s", "'ll"]
EDGE_CASE_SNIPPETS += ["<|endoftext|>", " jazz"]


@cache
def encoder(name):
    return tokenizing.FragmentEncoder(brute_force.tokenizer(name).to_str())


def encode(fragment_encoder, texts):
    ids, offsets = fragment_encoder.encode(pa.array(texts, pa.string()))
    return [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(EDGE_CASE_SNIPPETS)).map("".join) | st.text(),
        max_size=4,
    )
)
def test_fragment_encoding_matches_full_text_encoding(name, texts):
    assert encode(encoder(name), texts) == [
        brute_force.token_ids(name, text)[:-1] for text in texts
    ]


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cached_words_are_not_reencoded(name, monkeypatch):
    encode(encoder(name), ["first second, third."])
    monkeypatch.setattr(encoder(name), "_ask", None)
    assert encode(encoder(name), ["first third, second."]) == [
        brute_force.token_ids(name, "first third, second.")[:-1]
    ]


def test_encoding_is_correct_after_cache_overflow(monkeypatch):
    monkeypatch.setattr(tokenizing, "MAX_CACHE_BYTES", 100)
    for text in (samples.generate_text(seed, 200) for seed in range(3)):
        assert encode(encoder(BYTE_TOKENIZER), [text]) == [
            brute_force.token_ids(BYTE_TOKENIZER, text)[:-1]
        ]


def test_incompatible_tokenizer_falls_back_to_full_text_encoding():
    prefix_space_tokenizer = Tokenizer.from_str(
        brute_force.tokenizer(BYTE_TOKENIZER).to_str()
    )
    prefix_space_tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(
        add_prefix_space=True
    )
    text = "One, two\nthree."
    assert encode(
        tokenizing.FragmentEncoder(prefix_space_tokenizer.to_str()), [text]
    ) == [prefix_space_tokenizer.encode(text).ids]


def test_missing_tokenizer_file_raises(spark, tmp_path):
    with pytest.raises(RatecastError, match="no tokenizer file"):
        tokenizing.Vocabulary(spark, BYTE_TOKENIZER, str(tmp_path))
