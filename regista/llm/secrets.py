"""Finding and masking secrets in texts: known formats, and strings too random to be words.

Known formats are regular expressions. Other candidates are long runs of the characters keys are
written in. A window slides over each run and counts its characters as it goes, one in and one
out, so the Shannon entropy of every window costs a single update. Windows above the limit of
their character class are reported unless an allow-list explains them.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from regista.llm.batches import PART_ROWS, add_columns

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
_NAMES = re.compile(r"password|passwd|secret|token|api_?key", re.I | re.A)
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Strings that look random but are no secrets: UUIDs, paths and identifiers of plain words.
ALLOWED = [
    re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}"),
    re.compile(r"[+/_=-]*([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4})([+/_=-]+([A-Z]?[a-z]+|[A-Z]+|[0-9]{1,4}))*[+/_=-]*"),
    re.compile(r"([A-Z]?[a-z]{3,}+[0-9]{0,4}+)++"),  # possessive, or a long word could be split in endless ways
]


@dataclass(frozen=True)
class CharacterClass:
    """Candidates of these characters are secrets where a window has more bits a character."""

    name: str
    members: re.Pattern
    window: int
    bits: float


#: The narrowest class that fits a candidate judges it.
CLASSES = [
    CharacterClass("entropy_hex", re.compile(r"[0-9a-f]+|[0-9A-F]+"), 20, 3.3),
    CharacterClass("entropy_key", re.compile(r"[A-Za-z0-9+/_=-]+"), 20, 3.9),
]


def random_spans(text: str, window: int, bits: float) -> Iterator[tuple[int, int]]:
    """The merged windows of ``text`` whose entropy is over ``bits``."""
    if len(text) < window:
        return
    log = [0.0, *[c * math.log2(c) for c in range(1, window + 2)]]
    most = window * (math.log2(window) - bits)
    counts: dict[str, int] = {}
    total, start, end = 0.0, -1, -1
    for i, c in enumerate(text):
        n = counts.get(c, 0)
        total += log[n + 1] - log[n]
        counts[c] = n + 1
        if i + 1 >= window:
            if total < most:
                if i + 1 - window > end:
                    if start >= 0:
                        yield start, end
                    start = i + 1 - window
                end = i + 1
            old = text[i + 1 - window]
            n = counts[old]
            total += log[n - 1] - log[n]
            counts[old] = n - 1
    if start >= 0:
        yield start, end


def known_secrets(text: str) -> list[tuple[str, int, int]]:
    """Leftmost non-overlapping matches of each known format: ``assign``, ``access``, ``hex``."""
    found = []
    if _NAMES.search(text):
        found += [("assign", *m.span()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    return found + [("hex", *m.span()) for m in HEX.finditer(text)]


def _outside(start: int, end: int, spans: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """What is left of ``start`` to ``end`` without ``spans``, which are sorted by start."""
    for _, a, b in spans:
        if a < end and start < b:
            if start < a:
                yield start, a
            start = b
    if start < end:
        yield start, end


def find_secrets(text: str | None) -> list[tuple[str, int, int]]:
    """(kind, start, end) in code points, by start; known formats come first at the same start.

    Known secrets are cut out of longer strings, and what is left on either side is judged by itself.
    """
    if not text:
        return []
    known = sorted(known_secrets(text), key=lambda x: x[1])
    found = list(known)
    for m in CANDIDATE.finditer(text):
        for start, end in _outside(*m.span(), known):
            part = text[start:end]
            if any(p.fullmatch(part) for p in ALLOWED):
                continue
            kind = next(c for c in CLASSES if c.members.fullmatch(part))
            found += [(kind.name, start + a, start + b) for a, b in random_spans(part, kind.window, kind.bits)]
    return sorted(found, key=lambda x: x[1])


SPAN = StructType([StructField("kind", StringType()), StructField("start", IntegerType()), StructField("end", IntegerType())])
_ARROW_SPAN = pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())])


def secret_spans(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """``docs`` with ``secrets``: an array of (kind, start, end) of each whole text.

    Null and empty texts have none. Repeated rows each get their own.
    """

    def compute(column: pa.Array) -> list[pa.Array]:
        found = [[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_secrets(t.as_py())] for t in column]
        return [pa.array(found, pa.list_(_ARROW_SPAN))]

    return add_columns(docs, compute, [StructField("secrets", ArrayType(SPAN))], keep)


def masked(text: str | None, mask: str = "[SECRET]") -> str | None:
    """``text`` with each secret replaced by ``mask``; overlapping ones by a single mask."""
    out, at = [], 0
    for _, start, end in find_secrets(text):
        if start >= at:
            out += [text[at:start], mask]
        at = max(at, end)
    return "".join([*out, text[at:]]) if out else text


def mask_secrets(docs: DataFrame) -> DataFrame:
    """``docs`` with the secrets in ``text`` masked; texts without any stay as they are."""
    compute = lambda column: [pa.array([masked(t.as_py()) for t in column], pa.string())]
    return add_columns(docs, compute, [StructField("text", StringType())], rows=PART_ROWS).select(*docs.columns)
