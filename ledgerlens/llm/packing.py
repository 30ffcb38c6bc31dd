"""Packing tokenised documents into as few fixed-length sequences as possible.

Documents longer than a sequence are cut into full pieces, with what is over
as the first piece.  Only the number of pieces of each length matters for how
they fit, and there are no more lengths than tokens in a sequence.  So the
packing is solved on that small histogram: first the Martello-Toth reduction
fixes sets of pieces that no other filling of a sequence can beat, and best
fit packs the rest.  The result is a list of patterns with their multiplicity,
and pieces take their places in it by their rank among those of equal length.
"""

from __future__ import annotations

import json
import os
import zlib
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tiktoken import Encoding

from ledgerlens.llm.mixture import before
from ledgerlens.llm.tables import row_id, shown_id, stored, table

LENGTH = 1024
END_ID = 2
VOCABULARY = "byte_bpe_50k.json"

_ID_BYTES = 4
# How byte-level vocabularies part a text: contractions, letters, digits, other signs, and blanks.
_PIECE = r"'(?:[sdmt]|ll|ve|re)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"


@lru_cache(maxsize=2)
def byte_level_encoder(path: str) -> Encoding:
    """The encoder of a byte-level vocabulary file; the file's added tokens keep their own ids where a text holds them."""
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    model, added = whole["model"], whole.get("added_tokens") or []
    if any(token.get(rule) for token in added for rule in ("single_word", "lstrip", "rstrip")):
        raise ValueError(f"{path} has added tokens that depend on the text around them")
    # Vocabulary files write printable Latin-1 bytes as they are, and the others in order from 256 on.
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = sorted(set(range(256)).difference(printable))
    byte = {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}
    merged = ["".join(m.split(" ") if isinstance(m, str) else m) for m in model["merges"]]
    ids = [model["vocab"][m] for m in merged]
    if ids != sorted(ids):
        raise ValueError(f"the ids in {path} don't follow the order of its merges")
    ranks = {bytes(byte[c] for c in token): model["vocab"][token] for token in [*byte, *merged]}
    special = {token["content"]: token["id"] for token in added}
    return Encoding(os.path.basename(path), pat_str=_PIECE, mergeable_ranks=ranks, special_tokens=special)


def cut_pieces(docs: DataFrame, tokenizer: str, length: int = LENGTH) -> DataFrame:
    """Tokenise each document, end it with END_ID and cut it: doc_id, piece, start, length, ids_crc32.

    A null text is empty and gives one piece, the end id alone.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = byte_level_encoder(tokenizer)
        names = ["doc_id", "piece", "start", "length", "ids_crc32"]
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                rows = []
                for doc, text in zip(part.column(0).to_pylist(), part.column(1).to_pylist(), strict=True):
                    ids = encoder.encode_to_numpy(text or "", allowed_special="all").astype("<u4").tobytes()
                    ids += END_ID.to_bytes(_ID_BYTES, "little")
                    n = len(ids) // _ID_BYTES
                    edges = [0, *range(n % length or length, n + 1, length)]
                    for piece, (a, b) in enumerate(zip(edges, edges[1:], strict=False)):
                        rows.append((doc, piece, a, b - a, zlib.crc32(ids[a * _ID_BYTES : b * _ID_BYTES])))
                columns = zip(*rows, strict=True)
                types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    schema = "doc_id long, piece int, start long, length long, ids_crc32 long"
    return docs.select(row_id().alias("doc_id"), "text").mapInArrow(cut, schema)


class _Lengths:
    """How many pieces of each length are still to be packed."""

    def __init__(self, counts: dict[int, int]):
        self.count = {n: c for n, c in counts.items() if c}
        self.sorted = sorted(self.count)

    def take(self, length: int, n: int) -> None:
        self.count[length] -= n
        if not self.count[length]:
            del self.count[length]
            self.sorted.pop(bisect_left(self.sorted, length))

    def largest(self, most: int, but: int = 0) -> int:
        """The largest length up to `most`, with one piece of length `but` already taken; 0 if none."""
        at = bisect_left(self.sorted, most + 1) - 1
        while at >= 0 and self.sorted[at] == but and self.count[but] < 2:
            at -= 1
        return self.sorted[at] if at >= 0 else 0

    def smallest_two(self, but: int) -> list[int]:
        """The two shortest other pieces, with one of length `but` already taken."""
        out: list[int] = []
        for n in self.sorted:
            out += [n] * min(2, self.count[n] - (n == but))
            if len(out) > 1:
                break
        return out[:2]


def reduce_by_dominance(lengths: _Lengths, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Take out sets of pieces that dominate every other way to fill a sequence with its longest piece.

    The longest piece j is fixed alone if nothing fits beside it, and with the
    longest piece that fits if the two fill the sequence or no third piece can
    join any pair.  All such sets of a length are fixed at once.
    """
    fixed = []
    for longest in reversed(list(lengths.sorted)):
        while lengths.count.get(longest):
            room = size - longest
            mate = lengths.largest(room, longest)
            if not mate:
                n = lengths.count[longest]
                fixed.append(((longest,), n))
                lengths.take(longest, n)
                continue
            two = lengths.smallest_two(longest)
            if mate != room and (len(two) == 2 and sum(two) <= room):
                break
            if mate == longest:
                n = lengths.count[longest] // 2
                lengths.take(longest, 2 * n)
            else:
                n = min(lengths.count[longest], lengths.count[mate])
                lengths.take(longest, n)
                lengths.take(mate, n)
            fixed.append(((longest, mate), n))
    return fixed


def best_fit(lengths: _Lengths, size: int) -> list[tuple[tuple[int, ...], int]]:
    """Pack the pieces, longest first, each into the open sequence with the least room that holds it."""
    open_by_room: dict[int, list[tuple[tuple[int, ...], int]]] = defaultdict(list)
    rooms: list[int] = []
    done = []

    def put(pattern: tuple[int, ...], n: int) -> None:
        room = size - sum(pattern)
        if not room:
            done.append((pattern, n))
            return
        if not open_by_room[room]:
            insort(rooms, room)
        open_by_room[room].append((pattern, n))

    for length in reversed(lengths.sorted):
        left = lengths.count[length]
        while left:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = size // length
                if left >= each:
                    put((length,) * each, left // each)
                    left %= each
                else:
                    put((length,) * left, 1)
                    left = 0
                continue
            room = rooms[at]
            pattern, n = open_by_room[room].pop()
            if not open_by_room[room]:
                rooms.pop(at)
            used = min(n, left)
            if used < n:
                put(pattern, n - used)
            put((*pattern, length), used)
            left -= used
    return done + [x for room in rooms for x in open_by_room[room]]


def patterns(counts: dict[int, int], size: int = LENGTH) -> list[tuple[tuple[int, ...], int]]:
    """Fillings of a sequence and how often each is used; together they hold the given pieces."""
    lengths = _Lengths(counts)
    return reduce_by_dominance(lengths, size) + best_fit(lengths, size)


def _places(counts: dict[int, int], size: int) -> list[tuple[int, int, int, int, int]]:
    """(length, first rank, last rank, sequence of the first rank, offset) for runs of equal pieces."""
    given: dict[int, int] = defaultdict(int)
    places, sequence = [], 0
    for pattern, n in patterns(counts, size):
        offset = 0
        for length in pattern:
            places.append((length, given[length], given[length] + n - 1, sequence, offset))
            given[length] += n
            offset += length
        sequence += n
    return places


def pack(pieces: DataFrame, size: int = LENGTH) -> DataFrame:
    """Add sequence_id and offset to pieces of at most `size` tokens, using few sequences."""
    # The histogram has at most `size` rows, and the places grow with its patterns, not with the data.
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    schema = "length long, first long, last long, sequence long, offset long"
    places = pieces.sparkSession.createDataFrame(_places(counts, size), schema)
    chunk = F.pmod(F.xxhash64("doc_id", "piece"), F.lit(1024)).cast("int")
    ranked = before(
        pieces.withColumn("chunk", chunk), "length", "chunk", ["doc_id", "piece", "start", "ids_crc32"], F.lit(1), "place"
    )
    return (
        ranked.join(F.broadcast(places), "length")
        .filter("place between first and last")
        .withColumn("sequence_id", F.col("sequence") + F.col("place") - F.col("first"))
        .select(*pieces.columns, "sequence_id", "offset")
    )


def pack_documents(docs: DataFrame, tokenizer: str | None = None) -> DataFrame:
    """Where each piece of each document stands in the packed sequences.

    `tokenizer` is the path of a byte-level vocabulary, by default the one in
    the folder that TOKENIZER_DIR names; every worker needs it at that path.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    placed = pack(stored(cut_pieces(docs, path), "pieces"))
    return placed.withColumn("doc_id", shown_id())


def packed_sequences(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of at most 1024 tokens."""
    return pack_documents(table(spark, root, "documents"))
