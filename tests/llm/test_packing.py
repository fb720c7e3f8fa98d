import os
import random
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from fieldsales.llm import tokens
from fieldsales.llm.packing import first_fit_decreasing, pack
from fieldsales.llm.tokens import WordEncoder, tokenizer_file
from tests.llm.rows import documents, odd_texts

TOKENIZER = tokenizer_file("word_bpe_49k.json")


@lru_cache
def tokenizer(path):
    found = Tokenizer.from_file(path)
    found.encode_special_tokens = True
    return found


def whole_text_ids(path, text):
    return tokenizer(path).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_give_the_ids_of_the_whole_text(name):
    path, rng = tokenizer_file(name), random.Random(1)
    encoder = WordEncoder(path)
    alphabet = ["a", "B", "ß", "é", "é", "Σ", " ", "  ", "\n", "\t", " ", " ", "\x1c", ".", ",", "'s", "'", "1", "½", "😀", "<|endoftext|>", "中", "_", "\x85", "\x0b"]
    texts = ["".join(rng.choice(alphabet) for _ in range(rng.randint(0, 40))) for _ in range(5000)]
    texts += odd_texts()
    ids, ends = encoder.encode(pa.array(texts))
    whole = encoder.tokenizer.encode_batch([text or "" for text in texts], add_special_tokens=False)
    for text, found, want in zip(texts, np.split(ids, ends[:-1]), whole):
        assert found.tolist() == want.ids, repr(text)


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_plain_words_are_not_normalized_and_split_again(name):
    encoder, seen = WordEncoder(tokenizer_file(name)), []

    class Noted:
        def encode_batch_fast(self, texts, **options):
            seen.extend(texts)
            return whole.encode_batch_fast(texts, **options)

    whole, encoder.tokenizer = encoder.tokenizer, Noted()
    text = "Some words, SOME words.\nWords (odd ones) d'été, été!"
    ids, _ = encoder.encode(pa.array([text]))
    assert ids.tolist() == whole_text_ids(tokenizer_file(name), text)
    assert sorted(seen) == [" (odd", " d'été,"]


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_pieces_seen_in_earlier_texts_are_not_encoded_again(name):
    encoder, seen = WordEncoder(tokenizer_file(name)), []
    encode = encoder.pieces.encode
    encoder.pieces.encode = lambda pieces: seen.extend(pieces.to_pylist()) or encode(pieces)
    for text in ("some red words", "some green words", "some red and green words"):
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole_text_ids(tokenizer_file(name), text)
    assert seen.count(" words") == seen.count(" green") == 1


def test_only_the_most_used_pieces_are_kept(monkeypatch):
    monkeypatch.setattr(tokens, "KEPT_STRINGS", 8)
    encoder = WordEncoder(TOKENIZER)
    for i in range(20):
        text = f"a usual word{i} and other{i} words{i}"
        ids, _ = encoder.encode(pa.array([text]))
        assert ids.tolist() == whole_text_ids(TOKENIZER, text)
        assert len(encoder.pieces.strings) <= 8
    assert " usual" in encoder.pieces.strings.to_pylist()


def test_first_fit_decreasing_matches_a_plain_search():
    lengths = np.random.default_rng(3).integers(1, 101, 300)
    sequence, offset = first_fit_decreasing(lengths, 100)
    free: list[int] = []
    for piece in sorted(range(300), key=lambda i: -lengths[i]):
        fit = next((i for i, room in enumerate(free) if room >= lengths[piece]), len(free))
        if fit == len(free):
            free.append(100)
        assert (sequence[piece], offset[piece]) == (fit, 100 - free[fit])
        free[fit] -= lengths[piece]


def test_every_id_is_packed_once_without_gaps(spark):
    texts = odd_texts()
    ids = [None, 3, 3, *range(3, len(texts))]
    packed = pack(documents(spark, texts, ids), TOKENIZER, end_id=1, capacity=256).collect()
    want = [(i, [*whole_text_ids(TOKENIZER, t), 1]) for i, t in zip(ids, texts)]
    assert sum(r["length"] for r in packed) == sum(len(x) for _, x in want)
    crc = {(i, len(x), zlib.crc32(np.array(x[s : s + 256], "<u4").tobytes()), s) for i, x in want for s in range(0, len(x), 256)}
    assert {(r["doc_id"], r["doc_tokens"], zlib.crc32(r["ids"]), r["start"]) for r in packed} == crc
    by_sequence = {}
    for r in packed:
        by_sequence.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for pieces in by_sequence.values():
        at = 0
        for offset, length in sorted(pieces):
            assert offset == at
            at += length
        assert at <= 256


def test_empty_table(spark):
    assert pack(documents(spark, []), TOKENIZER).count() == 0


def test_little_padding(spark, data_root):
    docs = spark.read.parquet(os.path.join(data_root, "sf0.01", "documents.parquet"))
    packed = pack(docs, TOKENIZER).groupBy("sequence_id").sum("length").collect()
    assert sum(r[1] for r in packed) > 0.97 * 2048 * len(packed)
