"""Finding personal data: e-mail and IP addresses, card and phone numbers.

Strict patterns find the usual forms. A semi-Markov conditional random field finds others,
such as ``jane (at) mail.example``, a phone number without its plus sign or a card number
with a mistyped digit. It scores whole candidate spans and chooses boundaries and kinds
together. It learns from the strict spans of a sample of the texts, and from rewritten ones.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterworks.llm.texts import per_text

KINDS = ("email", "ip", "card", "phone")
#: Most tokens in a span, documents in the training sample, and regions that are learnt from.
LONGEST, SAMPLE, REGIONS = 16, 5000, 1000

# Possessive repeats find what greedy ones would, in time linear in the text.
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[int, int, int]  #: index of the kind, start and end


def _digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def passes_luhn(digits: str) -> bool:
    """Whether the last digit is the check digit of a card number."""
    doubled = (sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (sum(map(int, digits[::-2])) + sum(doubled)) % 10 == 0


def strict_spans(text: str) -> list[Span]:
    """Spans of the strict patterns, by kind and start. Spans of different kinds may overlap."""
    found, end = [], 0
    at = text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at) if start < at else None
        if domain:
            end = domain.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-3:]) <= 255 for p in m.group().split("."))]
    found += [(2, *m.span()) for m in _CARD.finditer(text) if m.end() - m.start() > 12 and 13 <= len(d := _digits(m.group())) <= 19 and passes_luhn(d)]
    found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_digits(m.group())) <= 15]
    return found


# --- regions, tokens and candidate spans -----------------------------------------------------

_AT = r"(?:@|[\[(]at[\])])"
_SIGNAL = re.compile(r"(?<!\S)[^\s0-9@(\[]*+(?:[(\[](?!at[\])])[^\s0-9@(\[]*+)*+[0-9@(\[]\S*+")
_TOKEN = re.compile(r"[^\W_]+|([^\s])\1*")


def regions(text: str) -> Iterator[tuple[int, int]]:
    """Stretches of words with a digit or an at sign, and a short word on either side."""
    start = end = -1
    for m in _SIGNAL.finditer(text):
        a = text.rfind(" ", max(0, m.start() - 40), max(0, m.start() - 1)) + 1
        a = a if a or m.start() < 40 else m.start()
        b = text.find(" ", m.end() + 1, m.end() + 40)
        b = b if b >= 0 else len(text) if len(text) < m.end() + 40 else m.end()
        if a > end >= 0:
            yield start, end
        if a > end or end < 0:
            start = a
        end = b
    if end >= 0:
        yield start, end


#: Properties of a whole span that the model weighs, as patterns.
_SHAPES = [re.compile(p) for p in (
    rf"^[\w.%+-]+ ?{_AT} ?[\w-]+(?:\.[\w-]+)+$", _AT, rf"{_AT}.*{_AT}", r"\.[^\W\d_]{2,}$",
    r"^\d{1,3}(?:\[?\.\]?\d{1,3}){3}$", r"^\d(?:[ -]?\d)*$", r"^\d{4}(?:[ -]?\d{4}){3}$", r"^\+", r"^\(?\d{3}\)?[ .-]?\d{3}[ .-]?\d{4}$",
    r"^[+\d][\d ().-]*\d$", r"[^\W\d_]", r"\s", r"[^\w\s.@()\[\]+-]", r"^[\d(+\[]*\D", r"\w$", r"^[\w+(]")]
_SIZES = (1, 5, 7, 9, 10, 12, 13, 16, 17, 20)
FEATURES = 1 + len(_SHAPES) + len(_SIZES) + 1 + 3


def _features(text: str, start: int, end: int) -> list[float]:
    span = text[start:end]
    digits = _digits(span)
    size = len(digits)
    before, after = text[start - 1:start], text[end:end + 2]
    return [1.0, *(bool(shape.search(span)) for shape in _SHAPES), *(size >= s for s in _SIZES), 13 <= size <= 19 and passes_luhn(digits),
            before.isalnum() or before in tuple("@.+-_"), after[:1].isalnum() or after[:1] in tuple("@_"), after[:1] in tuple(".-") and after[1:].isalnum()]


class Lattice:
    """All ways to cut some regions into single tokens and candidate spans."""

    def __init__(self, texts: list[tuple[str, int, int]]):
        self.tokens = [[m.span() for m in _TOKEN.finditer(text, a, b)] for text, a, b in texts]
        self.sizes = np.array([len(t) for t in self.tokens])
        where, features = [], []
        for r, ((text, _, _), tokens) in enumerate(zip(texts, self.tokens)):
            words = [text[a:b] for a, b in tokens]
            at = np.cumsum([0, *(w == "@" or w == "at" and before in "[(" for before, w in zip(["", *words], words))])
            numbers = np.cumsum([0, *(any("0" <= c <= "9" for c in w) for w in words)])
            letters = np.cumsum([0, *(w.isalnum() and not w.isdecimal() for w in words)])
            for i, (start, _) in enumerate(tokens):
                if not (text[start].isalnum() or text[start] in "+(") or text.startswith("(at)", start):
                    continue
                for j in range(i + 1, min(len(tokens), i + LONGEST) + 1):
                    end = tokens[j - 1][1]
                    candidate = at[j] > at[i + 1] == at[i] or numbers[j] > numbers[i] and letters[j] == letters[i]
                    if candidate and text[end - 1].isalnum() and "\n" not in text[start:end]:
                        where.append((r, j, j - i - 1))
                        features.append(_features(text, start, end))
        self.where = tuple(np.array(where, dtype=int).reshape(-1, 3).T)
        self.features = np.array(features, dtype=float).reshape(-1, FEATURES)

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """By region, end, length less one, and kind. The last kind is a single other token,
        which scores 0."""
        found = np.full((len(self.tokens), self.sizes.max(initial=0) + 1, LONGEST, len(KINDS) + 1), -np.inf)
        found[:, 1:, 0, -1] = 0
        found[(*self.where, slice(None, -1))] = self.features @ weights
        return found


def _log_sum(x: np.ndarray, axis: int | tuple[int, ...]) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    top[~np.isfinite(top)] = 0
    with np.errstate(divide="ignore"):
        return np.log(np.exp(x - top).sum(axis=axis)) + np.squeeze(top, axis)


@dataclass
class Model:
    """Weights of the properties for each kind, and of each kind after another."""

    weights: np.ndarray
    follows: np.ndarray

    def _entries(self, scores: np.ndarray, over) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Fills in, from left to right, the score of entering each kind at each place."""
        n, places, longest, kinds = scores.shape
        entry = np.full((n, places + longest, kinds), -np.inf)  # shifted by the longest span
        entry[:, longest] = 0
        for j in range(1, places):
            ways = scores[:, j] + entry[:, j:j + longest][:, ::-1]
            reached = over(ways, 1)
            yield j, entry, ways
            entry[:, j + longest] = over(reached[:, :, None] + self.follows, 1)

    def decode(self, lattice: Lattice) -> list[list[Span]]:
        """The best spans of each region, by dynamic programming over its tokens."""
        if not len(lattice.tokens):
            return []
        scores = lattice.scores(self.weights)
        length, best = np.zeros((2, *scores.shape[:2], scores.shape[3]), dtype=int), np.full((*scores.shape[:2], scores.shape[3]), -np.inf)
        for j, _, ways in self._entries(scores, lambda x, axis: x.max(axis=axis)):
            length[0][:, j], best[:, j] = ways.argmax(axis=1) + 1, ways.max(axis=1)
        found = []
        for r, tokens in enumerate(lattice.tokens):
            spans, j = [], len(tokens)
            kind = int(best[r, j].argmax()) if j else 0
            while j > 0:
                i = j - int(length[0][r, j, kind])
                if kind < len(KINDS):
                    spans.append((kind, tokens[i][0], tokens[j - 1][1]))
                kind, j = int((best[r, i] + self.follows[:, kind]).argmax()), i
            found.append(spans[::-1])
        return found

    def gradient(self, lattice: Lattice, truth: np.ndarray, pairs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Of the log-likelihood of the true spans: what they hold less what is expected.

        ``truth`` marks the kind of each candidate span, ``pairs`` counts kinds after others."""
        scores = lattice.scores(self.weights)
        n, places, longest, kinds = scores.shape
        reached = np.full((n, places, kinds), -np.inf)
        for j, entry, ways in self._entries(scores, _log_sum):
            reached[:, j] = _log_sum(ways, 1)
        rest = np.full((n, places + longest, kinds), -np.inf)  # of what follows a span that ends here
        total = _log_sum(reached[np.arange(n), lattice.sizes], 1)
        expected = np.zeros_like(self.follows)
        for i in range(places - 1, -1, -1):
            ends = np.arange(i + 1, min(i + longest, places - 1) + 1)
            if len(ends):
                leaving = _log_sum(scores[:, ends, ends - i - 1] + rest[:, ends], 1)
                rest[:, i] = _log_sum(leaving[:, None] + self.follows, 2)
                if i:
                    joint = reached[:, i, :, None] + self.follows + leaving[:, None] - total[:, None, None]
                    expected += np.exp(joint).sum(axis=0)
            rest[lattice.sizes == i, i] = 0
        region, end, more = lattice.where
        log = entry[region, end - more - 1 + longest, :-1] + lattice.features @ self.weights + rest[region, end, :-1] - total[region, None]
        return lattice.features.T @ (truth - np.exp(log)), pairs - expected


# --- learning --------------------------------------------------------------------------------

def _variants(text: str, kind: int, rng: random.Random) -> list[str]:
    """Other ways in which people write a piece of personal data."""
    if KINDS[kind] == "email":
        named = text.translate(dict(zip(b"0123456789", "aeilmnorst")))  # most names have no digits
        return [x.replace("@", rng.choice(signs)) for x in (text, named) for signs in ((" @ ",), (" (at) ", " [at] ", "(at)", "[at]"))]
    if KINDS[kind] == "ip":
        return [text.replace(".", "[.]"), "[.]".join(str(rng.randrange(20)) for _ in range(4))]
    digits = _digits(text)
    if KINDS[kind] == "card":
        at = rng.randrange(len(digits))
        wrong = digits[:at] + str((int(digits[at]) + rng.randrange(1, 10)) % 10) + digits[at + 1:]
        return [wrong, rng.choice(" -").join(wrong[i:i + 4] for i in range(0, len(wrong), 4))]
    local = digits[-10:]
    return [f"({local[:3]}) {local[3:6]}-{local[6:]}", "-".join((local[:3], local[3:6], local[6:]))] if len(digits) > 9 else []


def _ordinary(rng: random.Random) -> str:
    """Numbers that are no personal data: dates, times, amounts, versions, counts and keys."""
    n = lambda a, b: rng.randrange(a, b)
    return rng.choice((f"{n(1900, 2100)}-{n(1, 13):02}-{n(1, 29):02}", f"{n(1, 29)}.{n(1, 13)}.{n(1900, 2100)}", f"{n(0, 24):02}:{n(0, 60):02}",
                       f"{n(1, 999)},{n(0, 1000):03}.{n(0, 100):02}", f"{n(0, 20)}.{n(0, 20)}.{n(0, 20)}", str(n(0, 10 ** n(1, 9))), f"{n(1, 100)}%",
                       f"{n(1, 100)}-{n(100, 1000)}", f"{rng.getrandbits(128):x}", f"@{rng.getrandbits(32):x}", f"{n(10**20, 10**24)}"))


def examples(text: str, rng: random.Random) -> Iterator[tuple[str, int, int, list[Span]]]:
    """Regions of a text with their true spans, and rewritten ones.

    Regions with long numbers that no strict pattern explains are left out: nobody knows what
    they are."""
    strict = strict_spans(text)
    for a, b in regions(text):
        spans = [s for s in strict if a <= s[1] and s[2] <= b]
        spans = [s for s in spans if not any(o != s and o[1] <= s[1] and s[2] <= o[2] for o in spans)]
        if sum(len(_digits(m.group())) > 6 for m in re.finditer(r"(?<![^\W\d])\d[\d .()-]*", text[a:b])) > sum(s[0] > 0 for s in spans):
            continue
        yield text, a, b, spans
        if len(spans) == 1:
            kind, start, end = spans[0]
            for new in _variants(text[start:end], kind, rng):
                yield text[a:start] + new + text[end:b], 0, b - a + len(new) - end + start, [(kind, start - a, start - a + len(new))]
            new = _ordinary(rng)
            yield text[a:start] + new + text[end:b], 0, b - a + len(new) - end + start, []


def train(found: list[tuple[str, int, int, list[Span]]], steps: int = 60, rate: float = 0.4, decay: float = 1e-3) -> Model:
    """Fits a model to regions by the gradient of their likelihood, with steps of adaptive size."""
    model = Model(np.zeros((FEATURES, len(KINDS))), np.zeros((len(KINDS) + 1,) * 2))
    if not any(spans for *_, spans in found):
        model.weights[0] = -np.inf  # nothing to learn from: find nothing
        return model
    lattice = Lattice([x[:3] for x in found])
    truth, pairs = np.zeros((len(lattice.features), len(KINDS))), np.zeros_like(model.follows)
    index = {key: i for i, key in enumerate(zip(*(x.tolist() for x in lattice.where)))}
    for r, (tokens, (*_, spans)) in enumerate(zip(lattice.tokens, found)):
        kinds, at = [], 0
        starts, ends = {a: i for i, (a, _) in enumerate(tokens)}, {b: i + 1 for i, (_, b) in enumerate(tokens)}
        for kind, start, end in sorted(spans, key=lambda s: s[1]):
            i, j = starts.get(start, -1), ends.get(end, -1)
            if i >= at and (r, j, j - i - 1) in index:
                truth[index[r, j, j - i - 1], kind] = 1
                kinds += [len(KINDS)] * (i - at) + [kind]
                at = j
        kinds += [len(KINDS)] * (len(tokens) - at)
        np.add.at(pairs, (kinds[:-1], kinds[1:]), 1)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (model.weights, model.follows)]
    for step in range(1, steps + 1):
        slopes = model.gradient(lattice, truth, pairs)
        for values, slope, (mean, square) in zip((model.weights, model.follows), slopes, moments):
            slope = slope / len(found) - decay * values
            mean += 0.1 * (slope - mean)
            square += 0.01 * (slope * slope - square)
            values += rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.99 ** step)) + 1e-8)
    return model


def learn(df: DataFrame, text: str = "text", sample: int = SAMPLE) -> Model:
    """Trains on the regions of about ``sample`` texts, chosen by their hash."""
    share = min(1.0, sample / max(df.count(), 1))
    chosen = df.select(F.col(text).alias("text")).where((F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share * (1 << 30)) & F.col("text").rlike("[0-9@]"))

    def found(text: str) -> tuple:
        return [[t[a:b], [list(s[:1]) + [s[1] - a, s[2] - a] for s in spans]] for t, a, b, spans in examples(text, random.Random(len(text)))],

    parts = chosen.select(F.explode(per_text("found array<struct<text:string,spans:array<array<int>>>>", lambda: found)("text")["found"]).alias("r"))
    rows = parts.select("r.*").distinct().orderBy(F.xxhash64("text"), "text").limit(REGIONS).withColumn("all", F.lit(0))

    def fitted(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values("text")
        model = train([(t, 0, len(t), [tuple(map(int, s)) for s in spans]) for t, spans in zip(rows["text"], rows["spans"])])
        return pd.DataFrame({"weights": [model.weights.ravel()], "follows": [model.follows.ravel()]})

    model = rows.groupBy("all").applyInPandas(fitted, "weights array<double>, follows array<double>").collect()
    if not model:
        return train([])
    return Model(np.array(model[0].weights).reshape(FEATURES, -1), np.array(model[0].follows).reshape(len(KINDS) + 1, -1))


# --- the job ---------------------------------------------------------------------------------

def all_spans(text: str, model: Model) -> tuple[list[Span], list[Span]]:
    """The strict spans, and these with the model's other ones, by kind and start."""
    strict = strict_spans(text)
    lattice = Lattice([(text, a, b) for a, b in regions(text)])
    more = [s for spans in model.decode(lattice) for s in spans if not any(s[1] < o[2] and o[1] < s[2] for o in strict)]
    return strict, sorted({*strict, *more})


def find(df: DataFrame, id: str = "doc_id", text: str = "text", sample: int = SAMPLE) -> DataFrame:
    """``(<id>, strict, spans)`` for each row of ``df``: arrays of ``(kind, start, end)``, by the
    order of :data:`KINDS` and then start. Places count code points, and ends are exclusive.

    ``spans`` has the strict spans and what the model adds where none is. Null texts are
    empty, and empty texts have no spans. Repeated rows stay. Without personal data in the
    sample, the model adds nothing.
    """
    model = learn(df, text, sample)

    def named(spans: list[Span]) -> list[tuple[str, int, int]]:
        return [(KINDS[kind], start, end) for kind, start, end in spans]

    def one(text: str) -> tuple:
        return tuple(map(named, all_spans(text, model)))

    kind = "array<struct<kind:string,start:int,end:int>>"
    found = df.select(F.col(id).alias("id"), per_text(f"strict {kind}, spans {kind}", lambda: one)(F.col(text)).alias("found"))
    return found.select(F.col("id").alias(id), "found.*")
