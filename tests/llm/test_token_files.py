"""Entropy-coded blocks and token files, by exact round trips."""

import os
import zlib

import numpy as np
import pytest
from tokenizers import Tokenizer

from policyflow.llm.rans import FrequencyTable, decode_block, encode_block
from policyflow.llm.token_files import read_token_files, write_token_files
from policyflow.llm.token_pieces import read_tokenizer


@pytest.mark.parametrize("size", [0, 1, 7, 64, 5000])
def test_blocks_round_trip(size):
    draw = np.random.default_rng(size)
    ids = np.minimum(draw.zipf(1.3, size), 49_999)
    table = FrequencyTable(np.bincount(ids, minlength=50_000))
    block = encode_block(ids, table, lanes=16, every=10)
    assert decode_block(block, table).tolist() == ids.tolist()
    # Every stretch between checkpoints decodes alone.
    parts = [decode_block(block, table, k, k + 1) for k in range(-(-size // 160))]
    assert [x for part in parts for x in part.tolist()] == ids.tolist()
    with pytest.raises(ValueError):
        decode_block(block[:-5] + bytes([block[-5] ^ 1]) + block[-4:], table)


def test_one_id_alone():
    table = FrequencyTable(np.array([0, 0, 3]))
    assert decode_block(encode_block(np.array([2, 2, 2]), table), table).tolist() == [2, 2, 2]


def test_files_hold_every_document(spark, scratch):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "odd", "documents.parquet"))
    table = write_token_files(docs, f"{scratch}/files", read_tokenizer(), block_ids=50_000)
    got = {r.doc_id: r for r in read_token_files(spark, f"{scratch}/files", table).collect()}
    library, start = Tokenizer.from_str(read_tokenizer()), 0
    for r in docs.select("doc_id", "text").orderBy("doc_id").collect():
        ids = np.array([*library.encode(r.text or "", add_special_tokens=False).ids, 2], "<u4").tobytes()
        row = got.pop(r.doc_id)
        assert (row.start, row.n_tokens, zlib.crc32(row.ids)) == (start, len(ids) // 4, zlib.crc32(ids))
        start += len(ids) // 4
    assert not got
    table = write_token_files(docs.limit(0), f"{scratch}/none", read_tokenizer())
    assert read_token_files(spark, f"{scratch}/none", table).collect() == []
