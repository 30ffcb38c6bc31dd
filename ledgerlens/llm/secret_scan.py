"""Finding secrets with regular expressions behind a trigram index.

Each rule's expression is turned into a Boolean query over trigrams: a text
can match only if it has, for every clause, all trigrams of one alternative.
A segment of documents is indexed by the trigrams that the rules ask for, the
postings are combined by each query, and only the candidates are searched.
A rule without mandatory trigrams is run over every text.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from re import _constants as kinds, _parser as parser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerlens.llm.tables import table
from ledgerlens.llm.words import chunks, text_bytes

# A clause is met by all trigrams of any one of its alternatives.
Clause = frozenset[frozenset[str]]

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret; `part` of the match, the whole by default, must have `least` characters."""

    kind: str
    pattern: str
    least: int = 1
    part: int = 0


BASE_RULES = (
    Rule(
        "assign",
        r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        6,
        2,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", 20),
    Rule("hex", r"(?<![0-9a-f])[0-9a-f]{24,}"),
)
KEY_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("signed_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{20,}"),
)
RULES = BASE_RULES + KEY_RULES


def _strings(tree) -> set[str] | None:
    """All strings the parsed expression can match, or None if there are many."""
    found = {""}
    for op, arg in tree:
        if op is kinds.LITERAL:
            more = {chr(arg)}
        elif op is kinds.SUBPATTERN:
            more = _strings(arg[3])
        elif op is kinds.BRANCH:
            parts = [_strings(x) for x in arg[1]]
            more = None if None in parts else set().union(*parts)
        elif op is kinds.IN and all(k is kinds.LITERAL for k, _ in arg):
            more = {chr(c) for _, c in arg}
        elif op is kinds.MAX_REPEAT and arg[1] == 1:
            more = _strings(arg[2])
            more = more if more is None or arg[0] else more | {""}
        else:
            more = None
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[Clause]:
    """The clauses that every text with a match of the pattern meets; none if any text may match."""
    clauses: list[Clause] = []

    def close(run: set[str]) -> None:
        # Letters are indexed in lower case, which also serves rules for either case.
        options = {frozenset(t.lower() for t in map("".join, zip(s, s[1:], s[2:])) if t.isascii()) for s in run}
        if frozenset() not in options:
            clauses.append(frozenset(options))

    def walk(tree) -> None:
        run = {""}
        for item in tree:
            more = _strings([item])
            if more is not None and len(run) * len(more) <= MOST_STRINGS:
                run = {a + b for a in run for b in more}
                continue
            close(run)
            run = more if more is not None else {""}
            if more is None and item[0] is kinds.SUBPATTERN:
                walk(item[1][3])
        close(run)

    walk(parser.parse(pattern, re.ASCII))
    return clauses


def _code(trigram: str) -> int:
    a, b, c = trigram.encode()
    return a << 16 | b << 8 | c


class Scanner:
    """Searches segments of texts for a set of rules."""

    def __init__(self, rules: tuple[Rule, ...]):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), trigram_query(r.pattern)) for r in rules]
        asked = sorted({t for _, _, query in self.rules for clause in query for option in clause for t in option})
        self.number = {t: i for i, t in enumerate(asked)}
        self.asked = np.zeros(1 << 24, np.uint8)
        self.asked[[_code(t) for t in asked]] = np.arange(1, len(asked) + 1)

    def postings(self, texts: pa.Array) -> np.ndarray:
        """A row per trigram asked for and a column per text: whether the text has it."""
        data, offsets = text_bytes(texts)
        held = np.zeros((len(self.number), len(texts)), bool)
        if len(data) < 3:
            return held
        low = data + (((data >= 65) & (data <= 90)) * np.uint8(32))
        number = self.asked[low[:-2].astype(np.int32) << 16 | low[1:-1].astype(np.int32) << 8 | low[2:]]
        at = np.flatnonzero(number)
        # A trigram across the border of two texts only adds a candidate.
        held[number[at] - 1, np.searchsorted(offsets, at, "right") - 1] = True
        return held

    def candidates(self, query: list[Clause], held: np.ndarray) -> np.ndarray:
        able = np.ones(held.shape[1], bool)
        for clause in query:
            able &= np.any([held[[self.number[t] for t in option]].all(axis=0) for option in clause], axis=0)
        return np.flatnonzero(able)

    def spans(self, texts: pa.Array) -> list[list[tuple[int, int, int]]]:
        """For each text its (start, rule number, end), in order; positions count code points."""
        found: list[list[tuple[int, int, int]]] = [[] for _ in range(len(texts))]
        held = self.postings(texts)
        for n, (rule, pattern, query) in enumerate(self.rules):
            for i in self.candidates(query, held):
                text = texts[int(i)].as_py() or ""
                for m in pattern.finditer(text):
                    if m.end(rule.part) - m.start(rule.part) >= rule.least:
                        found[i].append((m.start(), n, m.end()))
        return [sorted(x) for x in found]


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The secrets of every document: doc_id, kinds, starts and ends, parallel arrays in text order.

    Matches of one rule don't overlap; those of different rules may.  A null
    text is empty; a document without secrets has empty arrays.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            for part in chunks(batch):
                spans = scanner.spans(part.column(1))
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column(0).cast(pa.int64()),
                        pa.array([[rules[n].kind for _, n, _ in x] for x in spans], pa.list_(pa.string())),
                        pa.array([[a for a, _, _ in x] for x in spans], pa.list_(pa.int64())),
                        pa.array([[b for _, _, b in x] for x in spans], pa.list_(pa.int64())),
                    ],
                    ["doc_id", "kinds", "starts", "ends"],
                )

    return docs.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, kinds array<string>, starts array<long>, ends array<long>"
    )


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets per document: counts of the three base kinds, their digest, and the spans of all kinds."""
    base = [r.kind for r in BASE_RULES]

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for row in batch.to_pylist():
                spans = list(zip(row["kinds"], row["starts"], row["ends"], strict=True))
                own = [x for x in spans if x[0] in base]
                joined = [",".join(f"{k}:{a}:{b}" for k, a, b in x) for x in (own, spans)]
                counts = {f"n_{kind}": sum(x[0] == kind for x in own) for kind in base}
                digest = hashlib.sha256(joined[0].encode()).hexdigest()
                out.append({"doc_id": row["doc_id"], **counts, "base_sha256": digest, "spans": joined[1]})
            yield pa.RecordBatch.from_pylist(out, schema=schema)

    schema = pa.schema(
        [("doc_id", pa.int64())]
        + [(f"n_{kind}", pa.int64()) for kind in base]
        + [("base_sha256", pa.string()), ("spans", pa.string())]
    )
    columns = "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
    return find_secrets(table(spark, root, "documents")).mapInArrow(summarise, columns)
