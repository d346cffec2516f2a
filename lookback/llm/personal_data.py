"""Finding e-mail and IP addresses, card and phone numbers in whole texts.

Patterns give the base spans.  A character-level bidirectional LSTM with CRF
transitions, trained from labelled spans, adds spans that the patterns miss,
such as phone numbers without a country code.  Every kind holds a digit or an
"@", so windows of text around these characters cover all that can be found.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lookback.llm.text import extended, slices

KINDS = ("email", "ip", "card", "phone")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
COUNTRY_CODE = re.compile(r"\+[0-9]+ ?")
SIGN = re.compile("[0-9@]")

Span = tuple[int, int, int]


def passes_luhn(digits: str) -> bool:
    return (sum(map(int, digits[::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])) % 10 == 0


def is_address(text: str) -> bool:
    return all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in text.split("."))


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Addresses from left to right; each "@" is looked at once, however long the text before it."""
    end = at = 0
    while (at := text.find("@", at)) >= 0:
        found = DOMAIN.match(text, at)
        start = at
        while start > end and (text[start - 1].isascii() and (text[start - 1].isalnum() or text[start - 1] in "._%+-")):
            start -= 1
        at += 1
        if found and start < at - 1:
            yield start, found.end()
            end = at = found.end()


def base_spans(text: str) -> list[Span]:
    """Start, kind and end of every span that the patterns find, in order of start, then kind."""
    spans = [(start, 0, end) for start, end in emails(text)] if "@" in text else []
    for found in IP.finditer(text):
        if is_address(found[0]):
            spans.append((found.start(), 1, found.end()))
    for found in CARD.finditer(text):
        if 12 <= len(digits := re.sub("[ -]", "", found[0])) <= 19 and passes_luhn(digits):
            spans.append((found.start(), 2, found.end()))
    if "+" in text:
        for found in PHONE.finditer(text):
            if 9 <= len(re.sub("[^0-9]", "", found[0])) <= 15:
                spans.append((found.start(), 3, found.end()))
    return sorted(spans)


WIDTH, STRIDE, HIDDEN = 96, 48, 24
TAGS = 1 + 2 * len(KINDS)
SYMBOLS = 128


@cache
def symbols() -> np.ndarray:
    """A symbol for each code point: letters and digits fall together, ASCII punctuation stays itself."""
    table = np.full(0x110000, 1, np.uint8)
    for c in range(0x110000):
        if chr(c).isalpha():
            table[c] = 2
    for c in range(33, 127):
        if not chr(c).isalnum():
            table[c] = c
    table[list(b"0123456789")] = 3
    table[list(b" \t\n\x0b\x0c\r")] = 4
    return table


def coded(text: str) -> np.ndarray:
    return symbols()[np.frombuffer(text.encode("utf-32-le", "replace"), np.uint32)]


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x))


def log_sum(x: np.ndarray, axis: int) -> np.ndarray:
    top = x.max(axis=axis, keepdims=True)
    return (top + np.log(np.exp(x - top).sum(axis=axis, keepdims=True))).squeeze(axis)


@dataclass
class Tagger:
    """Weights of a bidirectional LSTM over characters with CRF transitions between tags.

    Tag 0 is plain text; 2k+1 begins a span of kind k and 2k+2 goes on with it.
    """

    weights: dict[str, np.ndarray]

    @classmethod
    def new(cls) -> Tagger:
        draw = np.random.default_rng(5).normal
        shapes = {"in0": (SYMBOLS, 4 * HIDDEN), "in1": (SYMBOLS, 4 * HIDDEN), "rec0": (HIDDEN, 4 * HIDDEN),
                  "rec1": (HIDDEN, 4 * HIDDEN), "out": (2 * HIDDEN, TAGS), "bias": (TAGS,), "next": (TAGS, TAGS)}
        weights = {name: draw(0, 0.1 if name[0] in "bn" else 0.2, shape).astype(np.float32) for name, shape in shapes.items()}
        for name in ("in0", "in1"):
            weights[name][:, HIDDEN:2 * HIDDEN] += 1  # cells start out keeping what they hold
        return cls(weights)

    def read(self, codes: np.ndarray, way: int, kept: list | None = None) -> np.ndarray:
        """States (time x row x hidden) of one direction; ``kept`` gets what training needs."""
        inputs, recurrent = self.weights[f"in{way}"], self.weights[f"rec{way}"]
        state = cell = np.zeros((len(codes), HIDDEN), np.float32)
        states = np.empty((codes.shape[1], len(codes), HIDDEN), np.float32)
        for t in range(codes.shape[1])[::-1 if way else 1]:
            gates = inputs[codes[:, t]] + state @ recurrent
            open_, new = sigmoid(gates[:, :3 * HIDDEN]), np.tanh(gates[:, 3 * HIDDEN:])
            before, last = state, cell
            cell = open_[:, HIDDEN:2 * HIDDEN] * cell + open_[:, :HIDDEN] * new
            shown = np.tanh(cell)
            states[t] = state = open_[:, 2 * HIDDEN:] * shown
            if kept is not None:
                kept.append((t, before, last, open_, new, shown))
        return states

    def scores(self, states: np.ndarray) -> np.ndarray:
        return states @ self.weights["out"] + self.weights["bias"]

    def tags(self, codes: np.ndarray) -> np.ndarray:
        """The best tag sequence of each row."""
        scores = self.scores(np.concatenate([self.read(codes, 0), self.read(codes, 1)], axis=2))
        best, back = scores[0], []
        for now in scores[1:]:
            paths = best[:, :, None] + self.weights["next"]
            back.append(paths.argmax(axis=1))
            best = paths.max(axis=1) + now
        found = [best.argmax(axis=1)]
        for step in reversed(back):
            found.append(step[np.arange(len(step)), found[-1]])
        return np.stack(found[::-1], axis=1)

    def gradients(self, codes: np.ndarray, tags: np.ndarray) -> dict[str, np.ndarray]:
        """Of the mean negative log-likelihood of the tags."""
        grads = {name: np.zeros_like(w) for name, w in self.weights.items()}
        kept: tuple[list, list] = ([], [])
        states = np.concatenate([self.read(codes, way, kept[way]) for way in (0, 1)], axis=2)
        scores, step = self.scores(states), self.weights["next"]
        ahead, behind = [scores[0]], [np.zeros_like(scores[0])]
        for now in scores[1:]:
            ahead.append(log_sum(ahead[-1][:, :, None] + step, 1) + now)
        for now in scores[:0:-1]:
            behind.append(log_sum(step + (now + behind[-1])[:, None], 2))
        behind.reverse()
        total = log_sum(ahead[-1], 1)
        rows, size = np.arange(len(codes)), len(codes)
        errors = np.exp(np.stack(ahead) + np.stack(behind) - total[:, None])
        for t in range(codes.shape[1]):
            errors[t, rows, tags[:, t]] -= 1
            if t:
                moves = ahead[t - 1][:, :, None] + step + (scores[t] + behind[t])[:, None] - total[:, None, None]
                grads["next"] += np.exp(moves).sum(axis=0) / size
                np.add.at(grads["next"], (tags[:, t - 1], tags[:, t]), -1 / size)
        errors /= size
        grads["bias"] = errors.sum(axis=(0, 1))
        grads["out"] = np.einsum("tbh,tbk->hk", states, errors, optimize=True)
        passed = errors @ self.weights["out"].T
        for way in (0, 1):
            recurrent, from_state, from_cell = self.weights[f"rec{way}"], 0, 0
            for t, before, last, open_, new, shown in reversed(kept[way]):
                let_in, keep, let_out = np.split(open_, 3, axis=1)
                state = passed[t][:, way * HIDDEN:(way + 1) * HIDDEN] + from_state
                cell = state * let_out * (1 - shown**2) + from_cell
                gates = np.concatenate([np.concatenate([cell * new, cell * last, state * shown], axis=1) * open_ * (1 - open_),
                                        cell * let_in * (1 - new**2)], axis=1)
                np.add.at(grads[f"in{way}"], codes[:, t], gates)
                grads[f"rec{way}"] += before.T @ gates
                from_state, from_cell = gates @ recurrent.T, cell * keep
        return grads

    def fit(self, codes: np.ndarray, tags: np.ndarray, steps: int, rows: int = 48, rate: float = 0.01) -> None:
        """Adam steps on random rows."""
        random, moments = np.random.default_rng(3), {n: np.zeros((2, *w.shape), np.float32) for n, w in self.weights.items()}
        for step in range(1, steps + 1):
            chosen = random.integers(0, len(codes), rows)
            grads = self.gradients(codes[chosen], tags[chosen])
            size = max(1.0, np.sqrt(sum((grad**2).sum() for grad in grads.values())) / 5)
            for name, grad in grads.items():
                grad /= size
                mean, square = moments[name]
                mean += 0.1 * (grad - mean)
                square += 0.01 * (grad**2 - square)
                self.weights[name] -= rate * (1 - step / (steps + 1)) * (mean / (1 - 0.9**step)) / (
                    np.sqrt(square / (1 - 0.99**step)) + 1e-6)


def labelled_windows(text: str) -> Iterator[tuple[bytes, bytes]]:
    """Symbols and tags of windows around each digit group or "@".

    About every other phone number loses its country code, so that the tagger learns the national form too.
    """
    parts, at, spans = [], 0, []
    moved = 0
    for start, kind, end in base_spans(text):
        cut = COUNTRY_CODE.match(text, start, end) if kind == 3 and crc32(text[start:end].encode()) % 2 and start >= at else None
        if cut:
            parts.append(text[at:start])
            at = cut.end()
            spans.append((start - moved, kind, end - moved - len(cut[0])))
            moved += len(cut[0])
        else:
            spans.append((start - moved, kind, end - moved))
    text = "".join(parts) + text[at:]
    codes = np.concatenate([np.zeros(STRIDE, np.uint8), coded(text), np.zeros(WIDTH, np.uint8)])
    tags = np.zeros(len(codes), np.uint8)
    for start, kind, end in spans:
        tags[STRIDE + start:STRIDE + end] = 2 * kind + 2
        tags[STRIDE + start] = 2 * kind + 1
    done = -1
    for found in SIGN.finditer(text):
        if found.start() >= done:
            begin = max(0, STRIDE + found.start() - (7 * found.start() + len(text)) % (WIDTH - 8))
            yield codes[begin:begin + WIDTH].tobytes(), tags[begin:begin + WIDTH].tobytes()
            done = found.start() + WIDTH // 2


def train(docs: DataFrame, text: str = "text", max_docs: int = 20_000, max_windows: int = 6_000, steps: int = 300) -> Tagger | None:
    """Fits a tagger to the base spans of about ``max_docs`` texts, drawn by hash; None if they hold no sign of any."""
    total = docs.count()
    rows = docs.select(F.col(text).alias("text")).where(
        F.pmod(F.xxhash64("text", F.lit(17)), F.lit(1_000_003)) < 1_000_003 * max_docs / max(total, 1))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [w for value in batch.column(0) for w in labelled_windows(value.as_py() or "")]
            yield pa.RecordBatch.from_arrays([pa.array([w[n] for w in found], pa.binary()) for n in (0, 1)], ["codes", "tags"])

    windows = (rows.mapInArrow(scan, "codes binary, tags binary")
               .orderBy(F.xxhash64("codes"), "codes", "tags").limit(max_windows).collect())
    if not windows:
        return None
    codes, tags = (np.frombuffer(b"".join(w[n] for w in windows), np.uint8).reshape(-1, WIDTH) for n in (0, 1))
    tagger = Tagger.new()
    tagger.fit(codes, tags, steps)
    return tagger


def plausible(kind: int, text: str) -> bool:
    """Whether a tagged span has the parts that its kind needs."""
    digits = re.sub("[^0-9]", "", text)
    return (DOMAIN.search(text) is not None, IP.fullmatch(text) is not None and is_address(text),
            12 <= len(digits) <= 19 and passes_luhn(digits), 9 <= len(digits) <= 15)[kind]


def tagged_spans(tagger: Tagger, texts: list[str]) -> list[list[Span]]:
    """Spans that the tagger finds in each text.

    Windows overlap by half; each character's tag comes from the window in which it lies nearest the
    middle, and spans are read off the joined tags, so none is cut at a window's edge.
    """
    places, rows = [], []
    for n, text in enumerate(texts):
        near = {(m.start() + side) // STRIDE for m in SIGN.finditer(text) for side in (-STRIDE, 0)}
        if near:
            codes = np.concatenate([np.zeros(STRIDE, np.uint8), coded(text), np.zeros(2 * WIDTH, np.uint8)])
            for window in sorted(near):
                places.append((n, window))
                rows.append(codes[(window + 1) * STRIDE:][:WIDTH])
    found: list[list[Span]] = [[] for _ in texts]
    joined: dict[int, dict[int, np.ndarray]] = {}
    for at in range(0, len(rows), 1024):
        for (n, window), tags in zip(places[at:at + 1024], tagger.tags(np.stack(rows[at:at + 1024])), strict=True):
            joined.setdefault(n, {})[window] = tags[STRIDE // 2:STRIDE // 2 + STRIDE]
    for n, windows in joined.items():
        spans: list[list[int]] = []
        for window, tags in sorted(windows.items()):
            for offset in np.flatnonzero(tags):
                at, tag = window * STRIDE + STRIDE // 2 + int(offset), int(tags[offset])
                kind = (tag - 1) // 2
                if tag % 2 == 0 and spans and spans[-1][1:] == [kind, at]:
                    spans[-1][2] += 1
                else:
                    spans.append([at, kind, at + 1])
        found[n] = [(start, kind, end) for start, kind, end in spans]
    return found


def find(docs: DataFrame, tagger: Tagger | None, text: str = "text") -> DataFrame:
    """``docs`` with ``spans``: kind, start and end (code points, end exclusive) of all personal data in each text.

    ``base`` marks the spans that the patterns give; the tagger's stand beside them where they overlap none
    and have the parts of their kind.  Sorted by start, then kind.  A null text has none.  A column named
    ``spans`` is replaced.
    """
    docs = docs.drop("spans")
    known = docs.sparkSession.sparkContext.broadcast(tagger)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for piece in slices(batch, text):
                texts = [value or "" for value in piece.column(text).to_pylist()]
                more = tagged_spans(known.value, texts) if known.value else [[] for _ in texts]
                for value, tagged in zip(texts, more, strict=True):
                    base = base_spans(value)
                    new = [s for s in tagged if plausible(s[1], value[s[0]:s[2]])
                           and not any(s[0] < end and start < s[2] for start, _, end in base)]
                    rows.append([{"kind": KINDS[kind], "start": start, "end": end, "base": is_base}
                                 for (start, kind, end), is_base in sorted([(s, True) for s in base] + [(s, False) for s in new])])
            spans = pa.array(rows, pa.list_(pa.struct(
                [("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32()), ("base", pa.bool_())])))
            yield pa.RecordBatch.from_arrays([*batch.columns, spans], [*batch.schema.names, "spans"])

    return docs.mapInArrow(scan, extended(
        docs.schema, "spans array<struct<kind:string,start:int,end:int,base:boolean>>"))
