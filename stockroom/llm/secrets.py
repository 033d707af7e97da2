"""Finding credentials in text: known forms, and strings that look random.

A tokenizer's vocabulary holds the frequent pieces of ordinary text, so
ordinary text needs few tokens for its length. A random string needs many. A
long run of key characters with few characters per token is therefore
reported, unless it is a digest or an identifier of a known form.
"""

from __future__ import annotations

import base64
import re
from functools import lru_cache
from typing import NamedTuple

from pyspark.sql import DataFrame

from stockroom.llm.corpus import map_texts

# Split pattern of the tokenizer's vocabulary file.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Random letters and digits take 1.3 to 1.9 characters a token, words over 3.
MAX_CHARS_PER_TOKEN = 2.2
# Without digits the two lie closer: random letters take up to 1.8, made-up words 1.9.
MAX_LETTERS_PER_TOKEN = 1.8
MIN_LENGTH = 20

# Kinds in the order in which spans with the same start are listed.
KINDS = ("assign", "access", "hex", "random")

_ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE
)
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"[0-9a-f]{32,}")
_LONG = re.compile(rf"[A-Za-z0-9+/_=-]{{{MIN_LENGTH},}}")

_LETTERS = re.compile(rf"[A-Za-z]{{{MIN_LENGTH},}}")

# Forms that look random but are no secrets: digests (MD5 to SHA-512), UUIDs,
# plain numbers and dates, and names made of words and short numbers.
_DIGEST = re.compile(r"(?:(?:md5|sha\d*)[-_=]?)?(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})", re.IGNORECASE)
_IDENTIFIER = re.compile(
    r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}|[0-9+/_=-]+|[^A-Za-z0-9]*(?:(?:[a-z]+|[0-9]{1,4})(?:[+/_=-]+|$))+",
    re.IGNORECASE,
)


class Span(NamedTuple):
    start: int
    kind: int
    end: int

    def __str__(self) -> str:
        return f"{KINDS[self.kind]}:{self.start}:{self.end}"


@lru_cache(maxsize=2)
def tokenizer(ranks_file: bytes):
    import tiktoken

    ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks_file.splitlines())}
    return tiktoken.Encoding("ranks", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def looks_random(text: str, encoding) -> bool:
    """Whether a run of key characters is a random string of no known form."""
    if _DIGEST.fullmatch(text):
        return False
    if any(len(part) <= MAX_LETTERS_PER_TOKEN * len(encoding.encode_ordinary(part)) for part in _LETTERS.findall(text)):
        return True
    if not re.search(r"[0-9]", text) or _IDENTIFIER.fullmatch(text):
        return False
    return len(text) <= MAX_CHARS_PER_TOKEN * len(encoding.encode_ordinary(text))


def find_spans(text: str | None, encoding) -> list[Span]:
    """Secrets in order of start, then kind. Random strings never overlap the others."""
    text = text or ""
    spans = []
    if "=" in text or ":" in text:
        spans += [Span(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[2]) >= 8]
    if "AKIA" in text:
        spans += [Span(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if m.end() - m.start() >= 16]
    runs = [(m.start(), m.end()) for m in _LONG.finditer(text)]
    # 32 hexadecimal characters in a row always lie inside such a run.
    spans += [Span(m.start(), 2, m.end()) for a, b in runs for m in _HEX.finditer(text, a, b)]
    known = sorted((s.start, s.end) for s in spans)
    at = reach = 0  # runs come in order, so one pass over the known spans is enough
    for a, b in runs:
        parts = []  # of the run, between the known spans
        while at < len(known) and known[at][0] < b:
            parts.append((max(a, reach), known[at][0]))
            reach = max(reach, known[at][1])
            at += 1
        parts.append((max(a, reach), b))
        spans += [Span(i, 3, j) for i, j in parts if j - i >= MIN_LENGTH and looks_random(text[i:j], encoding)]
    return sorted(spans)


def read_ranks(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


def scan_secrets(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The secrets of each document.

    ``secrets`` is an array of kind, start and end (code points, end
    exclusive), in order of start and then of kind: ``assign`` (a value given
    to a password, token or key), ``access`` (AKIA access keys), ``hex`` (32
    or more hexadecimal digits) and ``random`` (strings that the tiktoken
    vocabulary at ``ranks_path`` needs many tokens for). Null and empty texts
    have none. Repeated rows each get a row; other columns are ignored.
    """
    ranks = read_ranks(ranks_path)

    def make():
        encoding = tokenizer(ranks)

        def scan(texts):
            return [
                [
                    [{"kind": KINDS[s.kind], "start": s.start, "end": s.end} for s in find_spans(t, encoding)]
                    for t in texts
                ]
            ]

        return scan

    return map_texts(docs, "secrets array<struct<kind:string,start:int,end:int>>", make, id_col, text_col)


def redact_secrets(
    docs: DataFrame, ranks_path: str, mark: str = "[SECRET]", text_col: str = "text", length_col: str = "n_chars"
) -> DataFrame:
    """The documents with every secret replaced by ``mark``; all rows and columns stay.

    Overlapping secrets become one mark. ``length_col``, where present, gets
    the new length of changed texts. Null texts stay null.
    """
    ranks = read_ranks(ranks_path)
    schema = docs.schema
    text_at = schema.names.index(text_col)
    length_at = schema.names.index(length_col) if length_col in schema.names else None

    def redact(batches):
        import pyarrow as pa

        encoding = tokenizer(ranks)
        for batch in batches:
            texts = batch.column(text_at).to_pylist()
            lengths = None if length_at is None else batch.column(length_at).to_pylist()
            for i, text in enumerate(texts):
                spans = find_spans(text, encoding)
                if not spans:
                    continue
                pieces, end = [], 0
                for span in spans:
                    if span.start >= end:
                        pieces += [text[end : span.start], mark]
                    end = max(end, span.end)
                texts[i] = "".join([*pieces, text[end:]])
                if lengths is not None:
                    lengths[i] = len(texts[i])
            columns = list(batch.columns)
            columns[text_at] = pa.array(texts, batch.schema.field(text_at).type)
            if lengths is not None:
                columns[length_at] = pa.array(lengths, batch.schema.field(length_at).type)
            yield pa.RecordBatch.from_arrays(columns, schema=batch.schema)

    return docs.mapInArrow(redact, schema)
