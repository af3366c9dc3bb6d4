"""Packed sequences hold every id once, in full sequences, with like documents together."""

from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from policyflow.llm.packing import powers_of_two, read_pieces, write_sequences
from policyflow.llm.token_pieces import read_tokenizer


def packed(spark, scratch, docs, size):
    write_sequences(docs, f"{scratch}/sequences", read_tokenizer(), size)
    return read_pieces(spark, f"{scratch}/sequences").collect()


@pytest.mark.parametrize("size", [8, 256])
def test_every_id_lies_in_one_piece(spark, scratch, size):
    # Invented texts: nothing, blanks, one word, repeats, a very long one.
    texts = [None, "", " \n ", "word", "two words", "two words", "naïve café \U0001f600", "long text " * 3000]
    rows = [(i, text, "x", i) for i, text in enumerate(texts)] + [(None, "no id", "x", 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids string, start int")
    found = packed(spark, scratch, docs, size)
    tokenizer = Tokenizer.from_str(read_tokenizer())
    pieces, sequences = defaultdict(list), defaultdict(list)
    for row in found:
        pieces[row.doc_id].append(row)
        sequences[row.sequence_id].append(row)
    for doc_id, text, *_ in rows:
        mine = sorted(pieces.pop(doc_id), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in mine), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        assert [row.start for row in mine] == np.cumsum([0, *[row.length for row in mine]])[:-1].tolist()
        assert {row.doc_tokens for row in mine} == {len(ids)}
    assert not pieces
    for members in sequences.values():
        members.sort(key=lambda row: row.offset)
        ends = np.cumsum([row.length for row in members]).tolist()
        assert [row.offset for row in members] == [0, *ends[:-1]]
        assert ends[-1] <= size and ends[-1].bit_count() == 1  # no padding needed


def test_like_documents_are_neighbours(spark, scratch):
    kinds = ["the cat sat on the mat and the dog", "el perro come en la casa de un gato", "0 1 2 3 4 5 6 7 8 9"]
    rows = [(i, f"{kinds[i % 3]} " * 20) for i in range(90)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(7)
    order = sorted(packed(spark, scratch, docs, 2048), key=lambda row: (row.sequence_id, row.offset))
    followed = [(a.doc_id % 3, b.doc_id % 3) for a, b in zip(order, order[1:], strict=False)]
    assert sum(a != b for a, b in followed) == 2


def test_empty_table(spark, scratch):
    assert packed(spark, scratch, spark.createDataFrame([], "doc_id long, text string"), 2048) == []


def test_powers_of_two():
    assert [list(powers_of_two(n)) for n in (0, 1, 6, 2047)] == [[], [1], [4, 2], [1024 >> i for i in range(11)]]
