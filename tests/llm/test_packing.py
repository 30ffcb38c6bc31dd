"""Pieces against the plain tokenizer, and sequences that hold every piece once and waste little."""

from __future__ import annotations

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from ledgerlens.llm.packing import VOCABULARY, byte_level_encoder, pack_documents, patterns


@pytest.fixture(scope="module")
def vocabulary():
    return os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)


def test_ids_are_those_of_the_vocabulary(vocabulary):
    rng = random.Random(3)
    parts = ["a", "é", "don't", " ", "  ", "\n", "\r\n", "\t", " ", " ", "\x85", "\x1c", "12", "!?", "<|endoftext|>", "。", "\v", "'LL", "'s", "😀", "\u0301"]
    texts = ["", " ", "\n", "a \n"] + ["".join(rng.choices(parts, k=12)) for _ in range(2000)]
    whole = Tokenizer.from_file(vocabulary)
    encoder = byte_level_encoder(vocabulary)
    for text in [*texts, "ab" * 5000, " " * 5000]:
        ids = encoder.encode_to_numpy(text, allowed_special="all").tolist()
        assert ids == whole.encode(text, add_special_tokens=False).ids, repr(text)


def test_every_piece_has_its_place(docs, rows, no_docs, vocabulary):
    whole = Tokenizer.from_file(vocabulary)
    found = pack_documents(docs).collect()
    texts = {r[0]: r[1] for r in rows}
    ids = {i: [*whole.encode(t or "", add_special_tokens=False).ids, 2] for i, t in texts.items()}
    sequences, seen = defaultdict(list), defaultdict(set)
    for r in found:
        piece = np.array(ids[r.doc_id][r.start : r.start + r.length], "<u4")
        assert len(piece) == r.length and zlib.crc32(piece.tobytes()) == r.ids_crc32
        seen[r.doc_id].update(range(r.start, r.start + r.length))
        sequences[r.sequence_id].append((r.offset, r.length))
    assert {i: len(x) for i, x in seen.items()} == {i: len(x) for i, x in ids.items()}
    for places in sequences.values():
        end = 0
        for offset, length in sorted(places):
            assert offset == end
            end += length
        assert end <= 1024
    assert len(sequences) <= sum(r.length for r in found) / 1024 * 1.05 + 1
    assert pack_documents(no_docs).count() == 0


@pytest.mark.parametrize("seed", range(20))
def test_patterns_hold_all_and_need_no_more_than_the_best(seed):
    rng = random.Random(seed)
    counts = defaultdict(int)
    for _ in range(7):
        counts[rng.randint(1, 12)] += 1
    found = patterns(dict(counts), 12)
    packed = defaultdict(int)
    for pattern, n in found:
        assert sum(pattern) <= 12
        for length in pattern:
            packed[length] += n
    assert packed == counts

    def fits(items, rooms):
        if not items:
            return True
        tried = set()
        for i, room in enumerate(rooms):
            if room >= items[0] and room not in tried:
                tried.add(room)
                if fits(items[1:], [*rooms[:i], room - items[0], *rooms[i + 1 :]]):
                    return True
        return False

    items = sorted((x for x, n in counts.items() for _ in range(n)), reverse=True)
    best = next(n for n in range(1, 8) if fits(items, [12] * n))
    assert best <= sum(n for _, n in found) <= best + (best > 3)
