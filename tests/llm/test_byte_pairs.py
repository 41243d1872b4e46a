"""Byte-level BPE against the tiktoken library, over texts made up here."""

import base64
import random

import numpy as np
import pytest
import tiktoken

from kontor.llm.byte_pairs import SPLIT_PATTERN, BytePairEncoder, RankQueue, decode_bytes, default_ranks, encode_bytes


@pytest.fixture(scope="module")
def ranks():
    with open(default_ranks(), "rb") as file:
        return file.read()


@pytest.fixture(scope="module")
def library(ranks):
    pairs = map(bytes.split, ranks.splitlines())
    return tiktoken.Encoding("own", pat_str=SPLIT_PATTERN, special_tokens={},
                             mergeable_ranks={base64.b64decode(token): int(rank) for token, rank in pairs})


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_queue_hands_out_ranks_in_order():
    pick = random.Random(5)
    for ranks in (1, 200, 257, 70_000):
        queue, due = RankQueue(ranks), [-1] * 50  # an entry holds while its rank is due at its position
        for _ in range(2_000):
            if pick.random() < 0.6:
                position = pick.randrange(50)
                due[position] = pick.randrange(-1, ranks)
                queue.push([(position, due[position])])
            else:
                rank, position = min(((rank, k) for k, rank in enumerate(due) if rank >= 0), default=(-1, -1))
                assert queue.pop(due) == (rank, position)
                due[position] = -1
        waiting = sorted((rank, k) for k, rank in enumerate(due) if rank >= 0)
        for rank, position in waiting:
            assert queue.pop(due) == (rank, position)
            due[position] = -1
        assert queue.pop(due) == (-1, -1) and not queue.filled and not any(queue.buckets)


def test_ids_match_the_library(ranks, library):
    encoder, pick = BytePairEncoder(ranks), random.Random(6)
    parts = [b.decode(errors="ignore") for b in library.token_byte_values()[::50]]
    parts += [" ", "  ", "\n", "\t", "'s", "'LL", "é", "漢字", "😀", "1", "²", "\x1c", "\x85", "　", "<|endoftext|>", "a", "aa"]
    for _ in range(5_000):
        text = "".join(pick.choices(parts, k=pick.randint(0, 12)))
        assert ids_of(encoder.encode(text)) == library.encode_ordinary(text)
        assert encoder.decode(encoder.encode(text)) == text.encode()


@pytest.mark.parametrize("letters", ["a", "ab", "etaoin", "漢字", " "])
def test_very_long_tokens(ranks, library, letters):
    text = "".join(random.Random(7).choices(letters, k=100_000))
    assert ids_of(BytePairEncoder(ranks).encode(text)) == library.encode_ordinary(text)


def test_odd_rows(spark, ranks, library):
    rows = [(1, None, 0), (2, "", 0), (3, "Same text", 1), (3, "Same text", 1), (None, " \n ", 2), (4, "word " * 50_000, 3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int")
    both = encode_bytes(docs, ranks, decoded=True)
    found = sorted((r.doc_id or 0, bytes(r.decoded).decode(), ids_of(r.ids)) for r in both.collect())
    assert found == sorted((i or 0, text or "", library.encode_ordinary(text or "")) for i, text, _ in rows)
    again = decode_bytes(encode_bytes(docs, ranks), ranks).collect()
    assert sorted((r.doc_id or 0, bytes(r.decoded).decode()) for r in again) == [x[:2] for x in found]
    assert encode_bytes(docs.limit(0), ranks).count() == 0
