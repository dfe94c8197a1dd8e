"""Token files as exact round trips, on small rows made up for the tests."""

import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from mercator.llm import interleaved_ans, token_files
from mercator.llm.queries import read_vocabulary
from mercator.llm.token_ids import WIDE_SPACES, TextEncoder
from mercator.session import scratch_dir


def test_pieces_have_the_ids_of_whole_texts():
    vocabulary, rng = read_vocabulary(), random.Random(3)
    parts = ["a", "The", " ", "  ", "\n", "\t", "\r\n", "'s", "12", "é", "\x1c", "\x0b", "<|endoftext|>", "!", "漢字", *WIDE_SPACES]
    texts = ["".join(rng.choices(parts, k=rng.randrange(25))) for _ in range(3000)] + [None, "", "   ", "x" * 5000]
    ids, counts = TextEncoder(vocabulary).encode(pa.array(texts))
    whole = Tokenizer.from_str(vocabulary).encode_batch([t or "" for t in texts], add_special_tokens=False)
    assert [p.tolist() for p in np.split(ids, np.cumsum(counts)[:-1])] == [e.ids for e in whole]


@pytest.mark.parametrize("symbols", [1, 2, 300, 60_000])
@pytest.mark.parametrize("n", [1, 63, 64, 65, 1000, 70_000, interleaved_ans.LANES * interleaved_ans.CHECKPOINT_STEPS * 2, 600_001])
def test_coded_symbols_decode_to_themselves(n, symbols):
    drawn = np.minimum(np.random.default_rng(n).pareto(0.6, n), symbols - 1).astype(np.int64)
    table = interleaved_ans.FrequencyTable(np.bincount(drawn))
    block = interleaved_ans.encode(drawn, table)
    assert (interleaved_ans.decode(block, table) == drawn).all()


TEXTS = [(3, "the end"), (1, None), (2, ""), (3, "the end"), (9, "word " * 3000), (None, "no id"), (5, "a<|endoftext|>b")]


def _written(spark, rows):
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, start int")
    folder = scratch_dir(spark, "token-files")
    token_files.write_token_files(docs.repartition(3), read_vocabulary(), folder)
    return folder


@pytest.mark.parametrize("block_ids", [token_files.BLOCK_IDS, 5])
def test_files_hold_all_documents_in_order(spark, monkeypatch, block_ids):
    monkeypatch.setattr(token_files, "BLOCK_IDS", block_ids)
    tokenizer, start = Tokenizer.from_str(read_vocabulary()), 0
    got = token_files.read_token_files(spark, _written(spark, TEXTS)).orderBy("start").collect()
    assert len(got) == len(TEXTS)
    for r, (doc_id, text) in zip(got, sorted(TEXTS, key=lambda r: r[0] or 0)):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.doc_id, r.start, zlib.crc32(r.ids)) == (doc_id, start, zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_no_documents(spark):
    assert token_files.read_token_files(spark, _written(spark, [])).collect() == []


def test_a_damaged_block_is_noticed(spark):
    folder, damaged = _written(spark, TEXTS), scratch_dir(spark, "token-files")
    # Damaged on purpose: one more byte in the coded words.
    spark.read.parquet(f"{folder}/blocks").withColumn("words", F.concat("words", F.lit(b"\0\0\0\0"))).write.parquet(f"{damaged}/blocks")
    spark.read.parquet(f"{folder}/frequencies").write.parquet(f"{damaged}/frequencies")
    with pytest.raises(Exception, match="damaged block"):
        token_files.read_token_files(spark, damaged).collect()
