"""Test the per-word encoder against full-text encoding by ``tokenizers``, using synthetic texts."""

import random

import pyarrow as pa
import pytest
from tokenizers import Tokenizer, normalizers

from estate_analytics.llm import tokenizer
from estate_analytics.llm.tokenizer import ALPHABET_LETTERS, Encoder, tokenizer_path
from tests.llm.texts import BYTE_TOKENIZER, SYLLABLES, WORD_TOKENIZER, generate_prose

EDGE_CASE_FRAGMENTS = [*"  \n\n\t\r.,!'7İΣßǅŉ́  가😀\x00", "'s", "<|endoftext|>"]


def assert_encoding_matches_library(
    reference: Tokenizer, encoder: Encoder, texts: list[str]
) -> None:
    offsets, ids = encoder.encode(pa.array(texts), end_id=0)
    for text, start, stop in zip(texts, offsets, offsets[1:]):
        assert (
            ids[start : stop - 1].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


@pytest.mark.parametrize("name", [WORD_TOKENIZER, BYTE_TOKENIZER])
def test_cache_overflow_preserves_token_ids_for_clean_and_noisy_text(name, monkeypatch):
    monkeypatch.setattr(tokenizer, "CACHED_WORDS", 3000)
    rng = random.Random(1)
    reference = Tokenizer.from_file(tokenizer_path(name))
    encoder = Encoder(reference.to_str())

    def generate_noisy_text() -> str:
        fragment_pools = rng.choices(
            [ALPHABET_LETTERS, SYLLABLES, EDGE_CASE_FRAGMENTS, " "],
            k=rng.randint(0, 30),
        )
        return "".join(map(rng.choice, fragment_pools))

    for _ in range(4):
        assert_encoding_matches_library(
            reference,
            encoder,
            [generate_prose(rng, 2000), *[generate_noisy_text() for _ in range(1500)]],
        )


def test_recognizes_alphabetic_added_token():
    reference = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    reference.add_tokens(["zork"])
    assert_encoding_matches_library(
        reference, Encoder(reference.to_str()), ["a zork unzorkish"]
    )


def test_applies_multi_character_normalizer():
    reference = Tokenizer.from_file(tokenizer_path(BYTE_TOKENIZER))
    reference.normalizer = normalizers.Replace("ph", "f")
    assert_encoding_matches_library(
        reference, Encoder(reference.to_str()), ["a photograph"]
    )
