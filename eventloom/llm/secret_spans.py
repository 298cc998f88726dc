"""Secrets in texts: three fixed patterns, and a conditional random field that finds more.

The tagger is a linear-chain conditional random field over tokens with the tags outside,
begin and inside. A token is described by its shape (character classes, length
and, for a few telling words, the word), by the shapes of its neighbours, and by whether the whole text looks like
code or settings. It learns from passages of the corpus itself, labelled by the
fixed patterns, and then also tags secrets that are written in other ways.

A token whose scores favour "outside" by more than all transitions together could gain is
outside on the best path whatever its neighbours are. The texts are cut at these tokens, which is
nearly all of them, and the Viterbi algorithm decodes what lies between.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGNMENT = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{14,}")
HEXADECIMAL = re.compile(r"[0-9a-f]{16,}")
KINDS = ("assign", "access", "hex", "tagged")

TOKEN = re.compile(r"[A-Za-z0-9+/_-]+|[^\sA-Za-z0-9+/_-]")
#: Words that often stand before a secret, in lower case.
TELLING_WORDS = ("password", "passwd", "passphrase", "pwd", "secret", "token", "api_key", "apikey", "key", "auth", "bearer", "credential", "private")
LENGTHS = (1, 2, 5, 8, 12, 16, 24, 36)
OUTSIDE, BEGIN, INSIDE = range(3)
SHAPES = 8 * len(LENGTHS) + len(TELLING_WORDS) + 4
NO_TOKEN = SHAPES - 1
#: Tokens on either side of a labelled token in a training passage.
MARGIN = 6
#: Passages of a text that are taken whatever they hold.
PLAIN_PASSAGES = 4
#: Texts with a fixed pattern, and texts of any kind, that the tagger learns from.
TRAINING_TEXTS = 2000
REMEMBERED_SHAPES = 400_000

Span = tuple[int, int, str]


def pattern_spans(text: str) -> list[Span]:
    """(start, end, kind) of the fixed patterns, by start and then kind."""
    found = [(m.start(), m.end(), "assign") for m in ASSIGNMENT.finditer(text) if m.end(2) - m.start(2) >= 12]
    found += [(m.start(), m.end(), "access") for m in ACCESS_KEY.finditer(text)]
    found += [(m.start(), m.end(), "hex") for m in HEXADECIMAL.finditer(text)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def shape(token: str) -> int:
    """The number of a token's shape, below ``SHAPES``."""
    if len(token) == 1 and not token.isalnum():
        return 8 * len(LENGTHS) + len(TELLING_WORDS) + (token in "=:")
    if token.lower() in TELLING_WORDS:
        return 8 * len(LENGTHS) + TELLING_WORDS.index(token.lower())
    digits = any(map(str.isdigit, token))
    letters = any(map(str.isalpha, token))
    cased = token != token.lower() and token[1:] != token[1:].lower()
    size = sum(len(token) >= n for n in LENGTHS) - 1
    return size * 8 + digits * 4 + letters * 2 + cased


class Shapes(dict):
    """Shapes of the tokens seen so far, computed on first use."""

    def __missing__(self, token: str) -> int:
        if len(self) >= REMEMBERED_SHAPES:
            self.clear()
        self[token] = found = shape(token)
        return found

    def of(self, text: str) -> np.ndarray:
        return np.array([self[t] for t in TOKEN.findall(text)], np.int16)


def looks_like_settings(text: str) -> int:
    return int(sum(map(text.count, "={};")) * 100 > len(text))


@dataclass(frozen=True)
class Tagger:
    """Weights by (tag) or (shape, tag), and of a step from one tag to the next."""

    own: np.ndarray
    before: np.ndarray
    after: np.ndarray
    text: np.ndarray
    step: np.ndarray

    def scores(self, shapes: np.ndarray, settings: int) -> np.ndarray:
        edge = np.array([NO_TOKEN], np.int16)
        return (self.own[shapes] + self.before[np.concatenate([edge, shapes[:-1]])]
                + self.after[np.concatenate([shapes[1:], edge])] + self.text[settings])

    def tags(self, shapes: np.ndarray, settings: int) -> np.ndarray:
        """The most likely tags of a text's tokens."""
        tags = np.zeros(len(shapes), np.int8)
        if not len(shapes):
            return tags
        scores = self.scores(shapes, settings)
        out, s = OUTSIDE, self.step
        gain = max(s[a, y] + s[y, b] - s[a, out] - s[out, b] for a in range(3) for b in range(3) for y in (BEGIN, INSIDE))
        open_ = np.flatnonzero(scores[:, 1:].max(axis=1) + gain >= scores[:, out])
        for run in np.split(open_, np.flatnonzero(np.diff(open_) > 1) + 1) if len(open_) else ():
            tags[run] = self._best_path(scores[run])
        return tags

    def _best_path(self, scores: np.ndarray) -> list[int]:
        """Viterbi, between two tokens that are outside."""
        best, steps = self.step[OUTSIDE] + scores[0], []
        for row in scores[1:]:
            reached = best[:, None] + self.step
            steps.append(reached.argmax(axis=0))
            best = reached.max(axis=0) + row
        path = [int((best + self.step[:, OUTSIDE]).argmax())]
        for came in reversed(steps):
            path.append(int(came[path[-1]]))
        return path[::-1]


def training_passages(text: str, shapes: Shapes) -> Iterator[tuple[np.ndarray, np.ndarray, int]]:
    """(shapes, tags, settings) of passages around labelled tokens, and of some spread over the text."""
    tokens = list(TOKEN.finditer(text))
    if not tokens:
        return
    starts = np.array([t.start() for t in tokens])
    tags = np.zeros(len(tokens), np.int8)
    for start, end, kind in pattern_spans(text):
        if kind == "assign":
            start = ASSIGNMENT.match(text, start).start(2)
        inside = slice(np.searchsorted(starts, start), np.searchsorted(starts, end))
        tags[inside] = INSIDE
        tags[inside.start:inside.start + 1] = BEGIN
    numbers, width = shapes.of(text), 2 * MARGIN + 1
    for middle in {*range(MARGIN, len(tokens), 1 + len(tokens) // PLAIN_PASSAGES), *np.flatnonzero(tags == BEGIN).tolist()}:
        first = max(0, min(middle - MARGIN, len(tokens) - width))
        if len(tokens) >= width:
            yield numbers[first:first + width], tags[first:first + width], looks_like_settings(text)


def fit(texts: Iterable[str]) -> Tagger:
    """Fit the tagger on passages of the texts."""
    shapes = Shapes()
    return fit_passages([p for t in texts for p in training_passages(t, shapes)])


def fit_passages(passages: list[tuple[np.ndarray, np.ndarray, int]], rounds: int = 60, rate: float = 0.3, shrink: float = 1e-3) -> Tagger:
    """Fit the tagger by maximum likelihood: gradients from forward and backward sums, scaled per weight."""
    weights = [np.zeros((SHAPES, 3)), np.zeros((SHAPES, 3)), np.zeros((SHAPES, 3)), np.zeros((2, 3)), np.zeros((3, 3))]
    weights[0][:, OUTSIDE] = 6.0  # a shape that was never seen stays outside
    start = [w.copy() for w in weights]
    if not passages:
        return Tagger(*weights)
    x, y = np.stack([p[0] for p in passages]).astype(int), np.stack([p[1] for p in passages]).astype(int)
    settings = np.array([p[2] for p in passages])
    edge = np.full((len(x), 1), NO_TOKEN)
    places = [x, np.hstack([edge, x[:, :-1]]), np.hstack([x[:, 1:], edge]), np.repeat(settings[:, None], x.shape[1], 1)]
    truth, squares = np.eye(3)[y], [np.full_like(w, 1e-6) for w in weights]

    def log_sum(values: np.ndarray, axis: int) -> np.ndarray:
        top = values.max(axis=axis, keepdims=True)
        return np.squeeze(top, axis) + np.log(np.exp(values - top).sum(axis=axis))

    for _ in range(rounds):
        emission, step = sum(w[p] for w, p in zip(weights, places)), weights[4]
        length = x.shape[1]
        forward, backward = np.zeros_like(emission), np.zeros_like(emission)
        forward[:, 0] = emission[:, 0]
        for t in range(1, length):
            forward[:, t] = emission[:, t] + log_sum(forward[:, t - 1, :, None] + step, 1)
            backward[:, -t - 1] = log_sum(step + (emission[:, -t] + backward[:, -t])[:, None, :], 2)
        total = log_sum(forward[:, -1], 1)[:, None, None]
        surplus = truth - np.exp(forward + backward - total)
        pairs = forward[:, :-1, :, None] + step + (emission + backward)[:, 1:, None, :]
        wanted = np.einsum("nta,ntb->ab", truth[:, :-1], truth[:, 1:]) - np.exp(pairs - total[..., None]).sum(axis=(0, 1))
        gradients = [np.zeros_like(w) for w in weights[:4]] + [wanted]
        for gradient, place in zip(gradients, places):
            np.add.at(gradient, place.ravel(), surplus.reshape(-1, 3))
        for w, w0, g, q in zip(weights, start, gradients, squares):
            g = g / len(x) - shrink * (w - w0)
            q += g * g
            w += rate * g / np.sqrt(q)
    return Tagger(*weights)


def trained_tagger(documents: DataFrame, texts: int = TRAINING_TEXTS) -> Tagger:
    """Fit the tagger on up to ``texts`` different texts with a fixed pattern and as many of any kind.

    The texts are picked by a hash, so the same table gives the same tagger however it is stored. Tasks cut
    the passages out of the whole texts, and only these go to the driver.
    """
    known = F.col("text").rlike(r"(?i)(?:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{14}|[0-9a-f]{16}")
    hashed = documents.select("text", F.xxhash64("text").alias("order")).where("text IS NOT NULL")
    picked = [df.select("order").distinct().orderBy("order").limit(texts) for df in (hashed.where(known), hashed)]

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shapes, seen = Shapes(), set()
        for batch in batches:
            rows = []
            for text, order in zip(batch["text"], batch["order"]):
                if order not in seen:
                    seen.add(order)
                    rows += [(order, n, x.tolist(), y.tolist(), s) for n, (x, y, s) in enumerate(training_passages(text, shapes))]
            yield pd.DataFrame(rows, columns=["order", "place", "shapes", "tags", "settings"])

    passages = (hashed.join(F.broadcast(picked[0].union(picked[1]).distinct()), "order").select("text", "order")
                .mapInPandas(cut, "order long, place int, shapes array<int>, tags array<int>, settings int")
                .dropDuplicates(["order", "place"]).orderBy("order", "place"))
    return fit_passages([(np.array(r["shapes"]), np.array(r["tags"]), r["settings"]) for r in passages.toLocalIterator()])


def spans(text: str, tagger: Tagger, shapes: Shapes) -> list[Span]:
    """All secrets of a text: the fixed patterns, and tagged tokens that lie outside them."""
    found = pattern_spans(text)
    tags = tagger.tags(shapes.of(text), looks_like_settings(text))
    if tags.any():
        run: list[int] = []
        added: list[Span] = []
        for token, tag in zip(TOKEN.finditer(text), tags):
            if run and tag != INSIDE:
                added.append((*run, "tagged"))
                run = []
            if tag:
                run = [run[0] if run else token.start(), token.end()]
        if run:
            added.append((*run, "tagged"))
        found += [s for s in added if all(s[1] <= b or e <= s[0] for b, e, _ in found)]
    return sorted(found, key=lambda s: (s[0], KINDS.index(s[2])))


def secret_spans(text: Column, tagger: Tagger) -> Column:
    """A column of arrays of (start, end, kind), in code points with the end exclusive; empty for null."""
    @F.pandas_udf("array<struct<start:long,end:long,kind:string>>")
    def found(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = Shapes()
        for batch in batches:
            yield pd.Series([[dict(zip(("start", "end", "kind"), s)) for s in spans(t or "", tagger, shapes)] for t in batch], dtype=object)

    return found(text)


def redacted(text: Column, tagger: Tagger, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; null stays null."""
    def cleaned(t: str, shapes: Shapes) -> str:
        kept, at = [], 0
        for start, end, _ in spans(t, tagger, shapes):
            if start >= at:
                kept += [t[at:start], mark]
            at = max(at, end)
        return "".join(kept) + t[at:]

    @F.pandas_udf("string")
    def replaced(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        shapes = Shapes()
        for batch in batches:
            yield pd.Series([None if t is None else cleaned(t, shapes) for t in batch], dtype=object)

    return replaced(text)
