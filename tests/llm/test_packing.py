"""Packing: every token once, in sequences without gaps, and with next to no padding."""

import os
import random
from collections import defaultdict

import numpy as np
import pytest

from revspan.llm import packing

TOKENIZER = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_first_fit_decreasing_equals_a_plain_search():
    rng = random.Random(1)
    for count in (0, 1, 2, 50, 333):
        sizes = np.array([rng.randint(1, 100) for _ in range(count)], np.int64)
        room, bins = [], []
        for piece in sorted(range(count), key=lambda i: (-sizes[i], i)):
            at = next((i for i, r in enumerate(room) if r >= sizes[piece]), len(room))
            if at == len(room):
                room.append(100), bins.append([])
            room[at] -= sizes[piece]
            bins[at].append(piece)
        assert packing.first_fit_decreasing(sizes, 100) == bins


@pytest.mark.parametrize("sizes", [[], [1], [2048], [2047, 2, 5000], list(range(1, 900)), [3] * 5000])
def test_sequences_are_full_or_as_long_as_a_power_of_two(sizes):
    packed = packing.pack(np.array(sizes, np.int64))
    lengths = [sum(n for _, _, n in own) for own in packed]
    assert sum(lengths) == sum(sizes) and all(n <= 2048 and n.bit_count() == 1 for n in lengths)
    seen = defaultdict(list)
    for doc, start, length in (piece for own in packed for piece in own):
        seen[doc].append((start, start + length))
    for doc, size in enumerate(sizes):
        pieces = sorted(seen[doc])
        assert [a for a, _ in pieces] == [0, *(b for _, b in pieces[:-1])] and pieces[-1][1] == size


def test_documents_come_back_whole(spark, odd_documents, no_documents):
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(TOKENIZER)
    library.encode_special_tokens = True
    rng = random.Random(4)
    parts = ["One", " ", "  ", "\n", "don't", "É", "é", " ́", "ΣΑΣ", "\x1c", "　", "日本", "<|endoftext|>", "42", "…!", "\t"]
    rows = [(i, "".join(rng.choices(parts, k=rng.randint(0, 40)))) for i in range(300)]
    made = spark.createDataFrame(rows, "doc_id long, text string").unionByName(
        odd_documents.selectExpr("doc_id + 1000 AS doc_id", "text"))
    whole = defaultdict(list)
    for row in made.collect():
        ids = library.encode(row.text or "", add_special_tokens=False).ids + [1]
        whole[row.doc_id, len(ids)].append(ids)
    pieces, sequences = defaultdict(list), defaultdict(list)
    for p in packing.pack_documents(made, TOKENIZER).collect():
        ids = np.frombuffer(p.ids, "<u4").tolist()
        assert len(ids) == p.length
        pieces[p.doc_id, p.doc_tokens].append((p.start, ids))
        sequences[p.sequence_id].append((p.offset, p.length))
    assert pieces.keys() == whole.keys()
    for doc, own in whole.items():
        if all(ids == own[0] for ids in own):  # repeated rows are packed each
            found = sorted(x for start, ids in pieces[doc] for x in enumerate(ids, start))
            assert found == sorted(x for ids in own for x in enumerate(ids))
    for own in sequences.values():
        own.sort()
        ends = np.cumsum([length for _, length in own]).tolist()
        assert [offset for offset, _ in own] == [0, *ends[:-1]] and ends[-1].bit_count() == 1
    assert packing.pack_documents(no_documents, TOKENIZER).count() == 0
