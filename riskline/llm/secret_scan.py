"""Secrets in text: fixed patterns, and a linear-chain conditional random field that finds more by context."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskline.llm.storage import fitted_in_a_task, with_workers

KINDS = ("assign", "access", "hex", "tagged")
ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ASSIGN_WORDS = ("password", "passwd", "secret", "token", "apikey", "api_key")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
LIKELY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}"

MOST_TRAINING_ROWS = 3000
MOST_TRAINING_CHARS = 20_000_000  # of all training texts together
OUTSIDE, BEGIN, INSIDE = range(3)
TOKEN = re.compile(r"([A-Za-z0-9+/_-]+(?:={1,2}(?![A-Za-z0-9+/_=-]))?)")
CONTEXT_WORDS = ("password", "passwd", "pwd", "secret", "token", "key", "apikey", "api_key", "auth", "bearer",
                 "credential", "private", "access", "login", "pass", "pin")
SIGNS = ":=\"'(/."
FEATURES = 337  # the last one is of no token and has no weight
WINDOW = 32  # tokens of one training example
PLAIN_SHARE = 16
NEARBY = 60  # characters kept around a shortened value
BATCH = 64
MOST_CACHED = 200_000  # words whose features a worker remembers


class Span(NamedTuple):
    start: int
    kind: int
    end: int


def pattern_spans(text: str) -> list[Span]:
    """Matches of the fixed patterns, by start and kind; positions are code points, the end exclusive."""
    spans = [Span(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [Span(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    lower = text.lower()
    if any(word in lower for word in ASSIGN_WORDS):
        spans += [Span(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if m.end() - m.start(2) >= 12]
    return sorted(spans)


def _shape(token: str) -> int:
    """Which kinds of characters a token has, and about how often they change."""
    kinds = [0 if c.islower() else 1 if c.isupper() else 2 if c.isdigit() else 3 for c in token]
    changes = sum(a != b for a, b in zip(kinds, kinds[1:]))
    return sum(1 << k for k in set(kinds)) * 8 + min(7, 8 * changes // len(token))


def _name(token: str) -> int:
    """Which of the words that announce a secret a token is or ends with; 0 for none."""
    low = token.lower().strip("_-=")
    return next((i for i, word in enumerate(CONTEXT_WORDS, 1) if low == word or low.endswith("_" + word)), 0)


class _Cache(dict):
    """Computes a value once per key, and forgets all when it has grown too large."""

    def __init__(self, compute):
        super().__init__()
        self.compute = compute

    def __missing__(self, key):
        if len(self) > MOST_CACHED:
            self.clear()
        self[key] = value = self.compute(key)
        return value


def _pack_token(token: str) -> int:
    """Shape, length class, name and a final equals sign of a token in one number."""
    return ((_shape(token) * 8 + min(7, len(token) // 8)) * 32 + _name(token)) * 4 + 2 * (len(token) >= 8) + token.endswith("=")


def _pack_gap(gap: str) -> int:
    """The sign before a token (0 for none), whether it assigns (also with a quote between), and whether the gap is blank."""
    bare = gap.rstrip(" ")
    assigned = bare.rstrip(" \"'")[-1:] in (":", "=") if bare else False
    sign = 1 + SIGNS.find((bare.rstrip(" \"'") if assigned else bare)[-1:] or " ")
    return 4 * sign + 2 * assigned + (not bare)


_TOKENS, _GAPS = _Cache(_pack_token), _Cache(_pack_gap)


def token_features(text: str) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start, end and features of every token of a text.

    A feature is a number below ``FEATURES``: the token's shape, length and kinds of characters, the
    words before and after it, the sign before it, how many digits the file has,
    and whether it is assigned to a name that secrets have.
    """
    parts = TOKEN.split(text)
    gaps, tokens = parts[:-1:2], parts[1::2]
    n = len(tokens)
    if not n:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty((0, 9), np.int64)
    ends = np.cumsum(np.fromiter(map(len, parts[:-1]), np.int64, 2 * n))
    packed = np.fromiter(map(_TOKENS.__getitem__, tokens), np.int64, n)
    before = np.fromiter((_GAPS[gap if len(gap) < 9 else gap[-9:]] for gap in gaps), np.int64, n)
    digits = min(7, int(40 * sum(map(text.count, "0123456789")) / len(text)))
    sign, assigned = before >> 2, (before >> 1) & 1
    # "name= value": the sign counts as a part of the name
    after_equals = np.concatenate([[False], (packed[:-1] & 1) > 0]) & ((before & 1) > 0)
    sign, assigned = np.where(after_equals, 1 + SIGNS.find("="), sign), assigned | after_equals
    name, length, shape = (packed >> 2) & 31, (packed >> 7) & 7, packed >> 10
    previous, following = np.concatenate([[0], name[:-1]]), np.concatenate([name[1:], [0]])
    long = (packed >> 1) & 1
    features = np.stack([
        shape, 128 + length, np.full(n, 144 + digits), 160 + sign, 176 + previous, 208 + following, 240 + 8 * sign + length,
        304 + 4 * long + 2 * (previous > 0) + assigned, 320 + (shape >> 3)], axis=1)
    return ends[::2], ends[1::2], features


class Field(NamedTuple):
    """Weights of the random field: by feature and state, and by state and next state."""

    emit: np.ndarray
    move: np.ndarray


_BARRED = np.zeros((3, 3))
_BARRED[OUTSIDE, INSIDE] = -1e9  # a secret starts with its first token


def _surely_outside(emit: np.ndarray, move: np.ndarray) -> np.ndarray:
    """Tokens that the best path leaves outside, whatever the others are.

    Put outside, a token changes its own weight and the moves around it, and an
    inside token after it has to begin a secret. Where its own weight outdoes the most
    that all this can cost, no best path has it in a secret.
    """
    states = range(3)
    cost = max(
        move[p, s] + move[s, n] + move[n, m] - move[p, OUTSIDE] - move[OUTSIDE, instead] - move[instead, m]
        for p in states for s in (BEGIN, INSIDE) for n in states for m in states
        for instead in [BEGIN if n == INSIDE else n] if min(move[p, s], move[s, n], move[n, m]) > -1e8)
    rename = np.append(np.maximum(0, emit[1:, INSIDE] - emit[1:, BEGIN]), 0)
    return emit[:, OUTSIDE] - emit[:, BEGIN:].max(axis=1) > max(0, cost) + rename + 1e-9


def decode(field: Field, features: np.ndarray) -> list[int]:
    """The most likely states of a text's tokens (Viterbi); what precedes and follows them is outside.

    Tokens that are surely outside part the text into short chains, which are decoded one by one.
    """
    emit = field.emit[np.asarray(features)].sum(axis=1)
    move = field.move + _BARRED
    states = np.zeros(len(emit), np.int64)
    open_ = np.concatenate([[False], ~_surely_outside(emit, move), [False]])
    edges = np.flatnonzero(open_[1:] != open_[:-1])
    for start, end in zip(edges[::2].tolist(), edges[1::2].tolist()):
        states[start:end] = _best_path(emit[start:end].tolist(), move.tolist())
    return states.tolist()


def _best_path(emit: list[list[float]], move: list[list[float]]) -> list[int]:
    states = range(3)
    best, back = [move[OUTSIDE][s] + emit[0][s] for s in states], []
    for e in emit[1:]:
        came = [max(states, key=lambda p: best[p] + move[p][s]) for s in states]
        best = [best[came[s]] + move[came[s]][s] + e[s] for s in states]
        back.append(came)
    path = [max(states, key=lambda s: best[s] + move[s][OUTSIDE])]
    for came in reversed(back):
        path.append(came[path[-1]])
    return path[::-1]


def _logsum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return np.squeeze(top, axis) + np.log(np.exp(x - top).sum(axis=axis))


def _windows(examples: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    """Cut labelled texts into windows of equal length; those that would cut a secret in two are left out.

    Of the windows without secrets and long tokens with digits, which are nearly all, one in ``PLAIN_SHARE`` stays.
    """
    features, states = [], []
    for f, s in examples:
        for at in range(0, len(s), WINDOW):
            part, after = s[at:at + WINDOW], s[at + WINDOW:at + WINDOW + 1]
            if INSIDE in (part[0], *after) or -1 in part:
                continue
            # Features 128 to 135 are lengths, 320 on are kinds of characters, of which 4 stands for digits.
            possible = (f[at:at + WINDOW, 1] > 128) & ((f[at:at + WINDOW, -1] - 320) & 4 > 0)
            if not part.any() and not possible.any() and len(s) > WINDOW and at // WINDOW % PLAIN_SHARE:
                continue
            short = WINDOW - len(part)
            features.append(np.pad(f[at:at + WINDOW], ((0, short), (0, 0)), constant_values=FEATURES - 1))
            states.append(np.pad(part, (0, short)))
    return np.array(features), np.array(states)


def fit(examples: list[tuple[np.ndarray, np.ndarray]], passes: int = 8, rate: float = 0.3, decay: float = 1e-4) -> Field:
    """Maximise the likelihood of labelled texts by scaled gradient steps (forward-backward on a batch of windows).

    A state of -1 means that nothing tells whether the token is a secret; its window is left out.
    """
    field = Field(np.zeros((FEATURES, 3)), np.zeros((3, 3)))
    features, states = _windows(examples)
    seen = Field(np.full((FEATURES, 3), 1e-2), np.full((3, 3), 1e-2))
    draw = np.random.default_rng(1)
    for _ in range(passes if len(states) else 0):
        order = draw.permutation(len(states))
        for rows in (order[i:i + BATCH] for i in range(0, len(order), BATCH)):
            f, true = features[rows], np.eye(3)[states[rows]]
            emit, move = field.emit[f].sum(axis=2), field.move + _BARRED
            ahead, behind = np.empty_like(emit), np.empty_like(emit)
            ahead[:, 0], behind[:, -1] = move[OUTSIDE] + emit[:, 0], move[:, OUTSIDE]
            for t in range(1, WINDOW):
                ahead[:, t] = _logsum(ahead[:, t - 1, :, None] + move, 1) + emit[:, t]
                behind[:, -1 - t] = _logsum(move + (emit[:, -t] + behind[:, -t])[:, None, :], 2)
            total = _logsum(ahead[:, -1] + behind[:, -1], 1)[:, None, None]
            steps = np.exp(ahead[:, :-1, :, None] + move + (emit[:, 1:] + behind[:, 1:])[:, :, None, :] - total[..., None])
            wrong = true - np.exp(ahead + behind - total)
            slope = np.stack([np.bincount(f.ravel(), np.repeat(wrong[..., k], f.shape[2], axis=1).ravel(), FEATURES)
                              for k in range(3)], axis=1)
            slope[-1] = 0
            turn = np.einsum("bti,btj->ij", true[:, :-1], true[:, 1:]) - steps.sum(axis=(0, 1))
            for weights, past, by in ((field.emit, seen.emit, slope), (field.move, seen.move, turn)):
                by = by - decay * len(rows) * weights
                past += by**2
                weights += rate * by / np.sqrt(past)
    return field


def _value(text: str, span: Span) -> Span:
    """Of an assignment only the value is the secret."""
    return span._replace(start=ASSIGN.match(text, span.start).start(2)) if span.kind == 0 else span


def _labelled(text: str, secrets: list[tuple[int, int]], unsure: list[tuple[int, int]]) -> tuple[np.ndarray, np.ndarray]:
    """Token features of a text and their states; -1 where nothing tells whether a token is a secret."""
    starts, ends, features = token_features(text)
    states = np.zeros(len(starts), np.int64)
    tokens = lambda start, end: slice(np.searchsorted(ends, start, "right"), np.searchsorted(starts, end))
    for span in unsure:
        states[tokens(*span)] = -1
    for span in secrets:
        found = tokens(*span)
        if (states[found] <= 0).all():
            states[found] = INSIDE
            states[found.start:found.start + 1] = BEGIN
    return features, states


def labelled_chains(text: str) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The tokens of a text with the states that the fixed patterns give them.

    Values too short for a pattern get no state. So that the field does not take
    length for what makes a secret, each assigned value also comes in a shortened
    copy, with the text around it.
    """
    values = [_value(text, s) for s in pattern_spans(text) if s.kind != 2 or not text[s.start:s.end].isdigit()]
    unsure = [m.span(2) for m in ASSIGN.finditer(text) if m.end() - m.start(2) < 12]
    if TOKEN.search(text):
        yield _labelled(text, [(s.start, s.end) for s in values], unsure)
    for i, (start, kind, end) in enumerate(values):
        if kind == 0:
            first, length = max(0, start - NEARBY), 6 + i % 6
            near = text[first:start + length] + text[end:end + NEARBY]
            yield _labelled(near, [(start - first, start - first + length)], [])


def all_spans(text: str, field: Field) -> tuple[list[Span], list[Span]]:
    """Pattern spans, and all spans: those plus what the field tags where no pattern matched.

    The field reads every token of the text.
    """
    base = pattern_spans(text)
    starts, ends, features = token_features(text)
    found: list[Span] = []
    states = np.array(decode(field, features), np.int64)
    for i in np.flatnonzero(states):
        if states[i] == INSIDE:
            found[-1] = found[-1]._replace(end=int(ends[i]))
        else:
            found.append(Span(int(starts[i]), 3, int(ends[i])))
    first, reach = [s.start for s in base], list(accumulate((s.end for s in base), max))
    free = lambda s: not (n := bisect_left(first, s.end)) or reach[n - 1] <= s.start
    return base, sorted(base + [s for s in found if free(s)])


def train_field(docs: DataFrame, most: int = MOST_TRAINING_ROWS, most_chars: int = MOST_TRAINING_CHARS) -> Field:
    """Fit the field on at most about ``most`` documents with ``most_chars`` characters, chosen by a hash of their text.

    Half of them hold something like a pattern's match, as far as there are so many.
    Labels come from the fixed patterns; the field carries these over to other
    tokens of like shape and context. One task fits it.
    """
    texts = docs.select("text", F.col("text").rlike(LIKELY).alias("likely")).where("text IS NOT NULL")
    sizes = {r.likely: r for r in texts.groupBy("likely").agg(F.count("*").alias("n"), F.sum(F.length("text")).alias("chars")).collect()}
    share = lambda r: int(1_000_000 * min(1.0, most / 2 / r.n, most_chars / 2 / max(1, r.chars)))
    step = F.pmod(F.xxhash64("text"), F.lit(1_000_000))
    sample = texts.where(reduce(or_, [(step < share(r)) & (F.col("likely") == k) for k, r in sizes.items()], F.lit(False))).select("text").distinct()
    return fitted_in_a_task(sample, lambda rows: fit([
        example for text in sorted(row["text"] for row in rows) for example in labelled_chains(text)]))


def _named(spans: list[Span]) -> list[tuple[str, int, int]]:
    return [(KINDS[s.kind], s.start, s.end) for s in spans]


def secret_spans(docs: DataFrame, field: Field | None = None) -> DataFrame:
    """Find secrets in every document's whole text.

    Returns one row per input row: ``doc_id``, ``text``, ``base_spans`` and
    ``spans``, arrays of (kind, start, end) in code points with the end exclusive.
    Base spans come from fixed patterns and are always kept; the random field adds
    spans of kind "tagged" where no pattern matched. Null and empty texts have no
    spans. Repeated rows are scanned each.
    """
    docs = with_workers(docs).select(F.col("doc_id").cast("long"), "text")
    model = docs.sparkSession.sparkContext.broadcast(field or train_field(docs))
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [all_spans(text.as_py() or "", model.value) for text in batch.column("text")]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text"), pa.array([_named(b) for b, _ in found], kind),
                 pa.array([_named(a) for _, a in found], kind)], ["doc_id", "text", "base_spans", "spans"])

    spans = "array<struct<kind:string,start:int,end:int>>"
    return docs.mapInArrow(scan, f"doc_id long, text string, base_spans {spans}, spans {spans}")


def redacted(text: str, spans: list[tuple[str, int, int]], mark: str = "[secret]") -> str:
    """The text with each span, or overlapping spans together, replaced by ``mark``."""
    parts, at = [], 0
    for _, start, end in sorted(spans, key=lambda s: s[1]):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redacted_documents(docs: DataFrame, field: Field | None = None, mark: str = "[secret]") -> DataFrame:
    """The documents, all columns as they are, with every secret in ``text`` replaced by ``mark``."""
    model = with_workers(docs).sparkSession.sparkContext.broadcast(field or train_field(docs))
    schema = docs.schema
    at = schema.names.index("text")

    def clean(text: str | None) -> str | None:
        spans = _named(all_spans(text or "", model.value)[1])
        return redacted(text, spans, mark) if spans else text

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = list(batch.columns)
            columns[at] = pa.array([clean(text.as_py()) for text in columns[at]], pa.string())
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(scan, schema)
