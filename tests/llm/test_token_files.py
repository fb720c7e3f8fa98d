import numpy as np
import pytest

from fieldsales.llm import ans, token_files
from fieldsales.llm.tokens import tokenizer_file
from tests.llm.rows import documents, odd_texts
from tests.llm.test_packing import whole_text_ids

TOKENIZER = tokenizer_file("byte_bpe_50k.json")


@pytest.mark.parametrize("n", [0, 1, 1023, 1025, 700_000])
def test_codec_round_trip_from_every_checkpoint(n):
    rng = np.random.default_rng(n)
    symbols = np.minimum(rng.geometric(0.01, n), 5000)
    table = ans.Table.from_shares(ans.shares(np.bincount(symbols, minlength=5001)))
    words, states, places = ans.encode(symbols, table)
    step = ans.LANES * ans.CHECKPOINT_STEPS
    for k, place in enumerate(places):
        want = symbols[k * step : (k + 1) * step]
        assert np.array_equal(ans.decode(words, states[k], place, len(want), table), want)
    assert len(places) == -(-n // step)


def test_shares_cover_the_range_and_every_symbol():
    for counts in ([1], [1] * 900_000 + [10**12], [5, 0, 3], list(range(2000))):
        share = ans.shares(np.array(counts))
        assert share.sum() == 1 << ans.PRECISION
        assert ((share > 0) == (np.array(counts) > 0)).all()


@pytest.fixture
def written(spark, tmp_dir, monkeypatch):
    monkeypatch.setattr(token_files, "BLOCK_IDS", 5000)
    texts = odd_texts()
    ids = [None, *range(len(texts), 1, -1)]
    token_files.write_token_files(documents(spark, texts, ids), f"{tmp_dir}/files", TOKENIZER, end_id=2)
    return f"{tmp_dir}/files", dict(zip(ids, texts))


def test_files_hold_all_ids_in_order(spark, written):
    path, texts = written
    start = 0
    rows = token_files.read_token_files(spark, path).collect()
    for r in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0)):
        want = [*whole_text_ids(TOKENIZER, texts[r["doc_id"]]), 2]
        assert (r["start"], r["n_tokens"]) == (start, len(want))
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        start += len(want)
    assert len(rows) == len(texts)


def test_a_damaged_block_is_noticed(spark, written):
    path, _ = written
    share = np.frombuffer(spark.read.parquet(f"{path}/table").first()["shares"], "<i8")
    block = spark.read.parquet(f"{path}/blocks").first().asDict()
    words = np.frombuffer(block["words"], "<u4").copy()
    words[0] ^= 1  # corrupted on purpose
    with pytest.raises(ValueError, match="damaged"):
        token_files.decode_segment({**block, "words": words.tobytes()}, 0, ans.Table.from_shares(share))


def test_empty_table(spark, tmp_dir):
    token_files.write_token_files(documents(spark, []), f"{tmp_dir}/files", TOKENIZER, end_id=2)
    assert token_files.read_token_files(spark, f"{tmp_dir}/files").count() == 0
