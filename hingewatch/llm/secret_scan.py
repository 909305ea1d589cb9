"""Secrets in training text: finding them and blanking them out."""

from __future__ import annotations

import base64
import os
import re
from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hingewatch.llm.words import small_batches

# Kinds with a fixed form, in the order in which spans at one place are listed.
ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
HEX_RUN = re.compile(r"[0-9a-f]{32,}")
FIXED_KINDS = ("assign", "access", "hex")
KINDS = (*FIXED_KINDS, "random")

# Strings that may be random, and those known to be harmless: UUIDs and digests
# of the usual lengths (MD5 and the SHA family).
LEAST_CHARS = 20
# How much of a string is looked up in the vocabulary at once: the time for one
# run of letters grows faster than its length.
TOKENIZED_CHARS = 4096
SEPARATORS = "+/_-"
WORD = re.compile(rf"[^{SEPARATORS}]+")
STRING = re.compile(rf"[A-Za-z0-9{SEPARATORS}]{{{LEAST_CHARS},}}")
UUID = re.compile(r"[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}")
JOINED = re.compile(rf"(?<![A-Za-z0-9])({UUID.pattern}|[0-9A-Fa-f]{{32,}})(?![A-Za-z0-9])")
DIGEST = re.compile(r"[0-9a-f]+|[0-9A-F]+")
DIGEST_LENGTHS = {32, 40, 56, 64, 96, 128}

# How a byte-pair vocabulary splits text before it looks for tokens.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def load_encoding(path: str) -> tiktoken.Encoding:
    with open(path, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("secrets", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})


def fixed_spans(text: str) -> list[tuple[int, int, str]]:
    """Spans of the kinds that a pattern alone defines."""
    spans = [(*m.span(), "assign") for m in ASSIGNED.finditer(text) if len(m[2]) >= 8]
    spans += [(*m.span(), "access") for m in ACCESS_KEY.finditer(text) if len(m[0]) >= 16]
    spans += [(*m.span(), "hex") for m in HEX_RUN.finditer(text)]
    return spans


def token_lengths(string: str, encoding: tiktoken.Encoding) -> list[int]:
    """Characters of each token of an ASCII string, in order."""
    parts = (string[i : i + TOKENIZED_CHARS] for i in range(0, len(string), TOKENIZED_CHARS))
    return [len(token) for part in parts for token in encoding.decode_tokens_bytes(encoding.encode_ordinary(part))]


def is_known_identifier(string: str) -> bool:
    return bool(UUID.fullmatch(string) or len(string) in DIGEST_LENGTHS and DIGEST.fullmatch(string))


def random_stretches(lengths: list[int], chars_per_token: float) -> Iterator[tuple[int, int]]:
    """Where tokens of these lengths are short on average for LEAST_CHARS or more
    characters: of the stretches close to each other, the one that has most
    tokens above the average."""
    at = [0, *accumulate(lengths)]
    excess = [k * chars_per_token - chars for k, chars in enumerate(at)]
    first = end = 0
    lowest = best = None
    while end < len(lengths):
        end += 1
        while at[end] - at[first] >= LEAST_CHARS:
            lowest = first if lowest is None or excess[first] < excess[lowest] else lowest
            first += 1
        if lowest is not None and excess[end] - excess[lowest] > (excess[best[1]] - excess[best[0]] if best else 0):
            best = lowest, end
        if best and (end == len(lengths) or at[end] - at[best[1]] >= LEAST_CHARS):
            yield at[best[0]], at[best[1]]
            first = end = best[1]
            lowest = best = None


def random_spans(string: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int]]:
    """The whole string if it is random, or else what is random in it, such as a
    key after the words of a path. Words cost a vocabulary few tokens; a long
    string that costs many for its length is random."""
    if is_known_identifier(string):
        return []
    if len(string) < chars_per_token * len(token_lengths(string, encoding)):
        return [(0, len(string))]
    spans: list[tuple[int, int]] = []
    others = JOINED.sub(lambda m: " " * len(m[0]) if is_known_identifier(m[0]) else m[0], string)
    for m in STRING.finditer(others):
        # Words of the string: what stands between separators.
        words = [w.span() for w in WORD.finditer(m[0])]
        for start, end in random_stretches(token_lengths(m[0], encoding), chars_per_token):
            # Whole words, as a key may begin or end like one.
            first = bisect_left(words, start, key=lambda w: w[1] - 1)
            last = bisect_left(words, end, key=lambda w: w[0]) - 1
            if last < first:
                continue
            start, end = words[first][0], words[last][1]
            if spans and m.start() + start < spans[-1][1]:
                start = spans.pop()[0] - m.start()
            spans.append((m.start() + start, m.start() + end))
    return spans


def secret_spans(text: str, encoding: tiktoken.Encoding, chars_per_token: float) -> list[tuple[int, int, str]]:
    """All spans (start, end, kind) by start, then kind. Random strings are looked
    for in all that the fixed kinds leave."""
    spans = fixed_spans(text)
    if spans:
        left = list(text)
        for start, end, _ in spans:
            left[start:end] = " " * (end - start)
        text = "".join(left)
    for m in STRING.finditer(text):
        spans += [(m.start() + start, m.start() + end, "random")
                  for start, end in random_spans(m[0], encoding, chars_per_token)]
    return sorted(spans, key=lambda s: (s[0], KINDS.index(s[2])))


def find_secrets(documents: DataFrame, vocabulary_path: str | None = None, chars_per_token: float = 1.9,
                 mark: str | None = None) -> DataFrame:
    """``documents`` with a column secrets: spans (start, end, kind) of every
    secret in the whole text, in code points, end exclusive.

    Kinds: assign (a value given to a password, token or key name), access (a
    cloud access key), hex (32 or more hex digits), and random: other strings of
    20 or more characters with fewer than ``chars_per_token`` characters for
    each token, unless they are UUIDs or digests, also where they are joined to
    words or to a secret of another kind. A null text has none. An
    existing column named secrets is replaced. With ``mark``, the text returned
    has it in place of each secret.

    ``vocabulary_path`` defaults to byte_bpe_50k.tiktoken in $TOKENIZER_DIR.
    """
    path = vocabulary_path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    columns = [c for c in documents.columns if c != "secrets"]
    rows = documents.select(*columns)
    text_at = columns.index("text")
    spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("kind", pa.string())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = load_encoding(path)
        for batch in small_batches(batches):
            found = [[dict(zip(("start", "end", "kind"), s)) for s in
                      secret_spans(text.as_py() or "", encoding, chars_per_token)] for text in batch.column(text_at)]
            out = [*batch.columns, pa.array(found, spans_type)]
            if mark is not None:
                texts = zip(batch.column(text_at).to_pylist(), found)
                out[text_at] = pa.array([blank(t, s, mark) if s else t for t, s in texts], batch.column(text_at).type)
            yield pa.RecordBatch.from_arrays(out, [*columns, "secrets"])

    schema = rows.withColumn("secrets", F.expr("cast(null as array<struct<start: int, end: int, kind: string>>)")).schema
    return rows.mapInArrow(scan, schema)


def blank(text: str, spans: list, mark: str) -> str:
    out, at = [], 0
    for span in spans:
        if span["end"] > at:
            out += [text[at : span["start"]], mark] if span["start"] >= at else []
            at = span["end"]
    return "".join([*out, text[at:]])


def blank_secrets(documents: DataFrame, mark: str = "[secret]", **options) -> DataFrame:
    """``documents`` with ``mark`` in place of every secret. No row is dropped
    and other texts stay as they are; n_chars, if there is one, follows."""
    new = find_secrets(documents, mark=mark, **options)
    hit = F.size("secrets") > 0
    if "n_chars" in documents.columns:
        length = F.char_length("text").cast(documents.schema["n_chars"].dataType)
        new = new.withColumn("n_chars", F.when(hit, length).otherwise(F.col("n_chars")))
    return new.select(*documents.columns)
