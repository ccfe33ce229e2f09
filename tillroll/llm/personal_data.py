"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Strict patterns with validity checks find the plain cases. Looser generators then propose overlapping
spans (numbers without a country code, grouped digits, spelled-out addresses); boosted trees judge them
by format and context, and a threshold per kind, set on rows the trees didn't learn from, decides.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import map_texts, read, saved

KINDS = ("email", "ip", "card", "phone")
LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
#: A run of digits can't match from its middle if it doesn't from its start, so only starts are tried.
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
DIGIT = re.compile("[0-9]")
DATE = re.compile(r"^(?:[0-9]{1,2}[ ./-]{1,2}[0-9]{1,2}[ ./-]{1,2}(?:19|20)?[0-9]{2}|(?:19|20)[0-9]{2}[ ./-][0-9]{1,2}[ ./-][0-9]{1,2})(?![0-9])")

Span = tuple[int, int, int]  # index in KINDS, start, end


def luhn(digits: str) -> bool:
    total = sum(map(int, digits[-1::-2])) + sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return total % 10 == 0


def digits_of(text: str) -> str:
    return "".join(DIGIT.findall(text))


def plain_spans(text: str) -> list[Span]:
    """Leftmost, non-overlapping matches of each kind that pass its check, by kind and start."""
    found, end, at = [], 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < at and (m := DOMAIN.match(text, at + 1)):
            end = m.end()
            found.append((0, start, end))
        at = text.find("@", max(at + 1, end))
    if DIGIT.search(text):
        found += [(1, *m.span()) for m in ADDRESS.finditer(text) if all(len(v := p.lstrip("0")) < 4 and int(v or 0) <= 255 for p in m[0].split("."))]
        found += [(2, *m.span()) for m in CARD.finditer(text) if len(m[0]) >= 16 and 16 <= len(d := digits_of(m[0])) <= 19 and luhn(d)]
    if "+" in text:
        found += [(3, *m.span()) for m in PHONE.finditer(text) if 8 <= len(digits_of(m[0])) <= 15]
    return found


#: What the looser generators look for, by kind.
PROPOSE = (
    (0, re.compile(r"[A-Za-z0-9._%+-]{1,64} ?(?:[\[(] ?at ?[\])]|@) ?[A-Za-z0-9-]{1,63}(?: ?(?:[\[(] ?dot ?[\])]|\.) ?[A-Za-z0-9-]{1,63}){1,4}", re.I)),
    (1, re.compile(r"(?<![0-9.])[0-9]{1,3}(?: ?[.,] ?[0-9]{1,3}){3}(?:[:/][0-9]{1,5})?(?![0-9])")),
    (2, re.compile(r"(?<![0-9])[0-9]{4}(?:[ ./_-]{0,2}[0-9]{2,6}){2,4}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])\(?[0-9]{2,4}\)?[ ./-]{1,2}[0-9]{2,4}(?:[ ./-][0-9]{2,4}){0,3}(?![0-9])")),
    (3, re.compile(r"(?<![0-9])00[1-9][0-9 ./-]{6,16}[0-9]")),
)
CONTEXT = tuple(re.compile(p, re.I) for p in (
    r"mail|contact|write|schreib|correo|courriel", r"\bip\b|host|server|addr|login", r"card|visa|karte|carte|tarjeta|pay",
    r"phone|tel|call|mobile|fax|ruf|appel|llama", r"[=#\"'/]\s*$|id|no\.|nr|token|password|version|order"))
N_FEATURES = 14 + len(CONTEXT)


def impossible(kind: int, value: str) -> bool:
    """Whether a value can't be of its kind, however it is written."""
    digits, groups = digits_of(value), re.findall("[0-9]+", value)
    if kind == 0:
        return not re.search("[A-Za-z]{2}[^A-Za-z]*$", value)
    if kind == 1:
        return any(int(g) > 255 for g in groups[:4])
    if kind == 2:
        return not (16 <= len(digits) <= 19 and luhn(digits))
    return not 7 <= len(digits) <= 15 or all(len(g) == 4 and g[:2] in ("19", "20") for g in groups) or bool(DATE.search(value))


def proposals(text: str) -> list[Span]:
    if "@" not in text and not DIGIT.search(text) and not re.search(r"[\[(] ?at", text, re.I):
        return []
    return [(kind, *m.span()) for kind, p in PROPOSE for m in p.finditer(text) if m.end() - m.start() > 6 and not impossible(kind, m[0])]


def features(text: str, span: Span) -> list[float]:
    """Format and context of a proposed span; none of them says whether a strict pattern accepts it."""
    kind, start, end = span
    value, before, after = text[start:end], text[max(0, start - 24) : start], text[end : end + 12]
    digits, groups = digits_of(value), re.findall("[0-9]+", value)
    return [kind, len(value), len(digits), len(groups), max(map(len, groups), default=0), min(map(len, groups), default=0),
            max((int(g) for g in groups if len(g) < 9), default=0), len(set(digits)), luhn(digits) if digits else 0,
            value.count(" "), value.count("."), value.count("-"), before[-1:].isalnum(), after[:1].isalnum(),
            *(bool(p.search(before)) for p in CONTEXT)]


@dataclass
class Trees:
    """Boosted trees of depth 2 over binned features, and the lowest accepted score of each kind."""

    edges: list[np.ndarray]
    splits: np.ndarray  # per tree: feature and bin of the root, of its left and of its right child
    leaves: np.ndarray
    base: float
    thresholds: np.ndarray

    def bins(self, x: np.ndarray) -> np.ndarray:
        return np.stack([np.searchsorted(e, x[:, k]) for k, e in enumerate(self.edges)], 1) if len(x) else x.astype(int)

    def score(self, x: np.ndarray) -> np.ndarray:
        b, rows, total = self.bins(x), np.arange(len(x)), np.full(len(x), self.base)
        for tree, leaf in zip(self.splits, self.leaves):
            right = b[:, tree[0, 0]] > tree[0, 1] if len(x) else np.zeros(0, bool)
            child = tree[1 + right.astype(int)]
            total += leaf[2 * right + (b[rows, child[:, 0]] > child[:, 1])]
        return 1 / (1 + np.exp(-total))


def best_split(bins: np.ndarray, gradient: np.ndarray, weight: np.ndarray) -> tuple[int, int]:
    """Feature and bin whose split lowers a second-order loss most."""
    best = (0.0, 0, 1 << 30)
    for k in range(bins.shape[1]):
        g, h = np.cumsum(np.bincount(bins[:, k], gradient)), np.cumsum(np.bincount(bins[:, k], weight))
        if len(g) > 1:
            gain = g[:-1] ** 2 / (h[:-1] + 1) + (g[-1] - g[:-1]) ** 2 / (h[-1] - h[:-1] + 1) - g[-1] ** 2 / (h[-1] + 1)
            at = int(gain.argmax())
            best = max(best, (float(gain[at]), k, at), key=lambda x: x[0])
    return best[1:]


def boost(x: np.ndarray, y: np.ndarray, trees: int = 60, rate: float = 0.2, precision: float = 0.98) -> Trees:
    """Fit on four fifths of the rows; on the rest, find each kind's lowest threshold, 0.5 at least, that keeps
    ``precision``. It lies halfway between the last row that may pass and the next one. A kind of which fewer
    than 20 rows would pass gets a threshold above 1, so that nothing does."""
    held = np.arange(len(x)) % 5 == 4
    edges = [np.unique(np.quantile(x[:, k], np.linspace(0, 1, 17)[1:-1])) if len(x) else np.zeros(0) for k in range(N_FEATURES)]
    share = (y[~held].sum() + 1) / ((~held).sum() + 2)
    model = Trees(edges, np.zeros((0, 3, 2), int), np.zeros((0, 4)), float(np.log(share / (1 - share))), np.full(len(KINDS), 2.0))
    bins, target = model.bins(x)[~held], y[~held]
    total, splits, leaves = np.full(len(target), model.base), [], []
    for _ in range(trees if 0 < target.sum() < len(target) else 0):
        p = 1 / (1 + np.exp(-total))
        gradient, weight = target - p, p * (1 - p)
        root = best_split(bins, gradient, weight)
        right = bins[:, root[0]] > root[1]
        tree = np.array([root, *(best_split(bins[s], gradient[s], weight[s]) if s.any() else (0, 1 << 30) for s in (~right, right))])
        child = tree[1 + right.astype(int)]
        leaf = 2 * right + (bins[np.arange(len(bins)), child[:, 0]] > child[:, 1])
        value = rate * np.bincount(leaf, gradient, 4) / (np.bincount(leaf, weight, 4) + 1)
        total += value[leaf]
        splits.append(tree), leaves.append(value)
    if splits:
        model.splits, model.leaves = np.array(splits), np.array(leaves)
    score = model.score(x[held])
    for kind in range(len(KINDS)):
        own = x[held, 0] == kind
        order = np.argsort(-score[own])
        right = np.cumsum(y[held][own][order]) / np.arange(1, own.sum() + 1)
        good = np.flatnonzero(right >= precision)
        if len(good) and good[-1] >= 19:
            last, after = np.append(score[own][order], 0)[good[-1] : good[-1] + 2]
            model.thresholds[kind] = max(0.5, (last + after) / 2)
    return model


def loose_form(kind: int, value: str, which: int) -> str:
    """A strictly matched value as people also write it, in a form that the strict patterns miss."""
    if kind == 0:
        name, domain = value.split("@")
        return (f"{name} (at) {domain}", f"{name} @ {domain}", f"{name}[at]{domain.replace('.', '[dot]')}")[which % 3]
    if kind == 1:
        return value.replace(".", (" . ", ",", ", ")[which % 3])
    if kind == 2:
        digits = digits_of(value)
        return "./_"[which % 3].join(digits[k : k + 4] for k in range(0, len(digits), 4))
    groups = re.findall("[0-9]+", value)
    return (value[1:], "00" + " ".join(groups), ".".join(groups), " ".join(groups[1:] if len(groups) > 3 else groups))[which % 4]


def look_alike(rng: random.Random) -> str:
    """A made-up number or phrase that a generator may propose, but that is no personal data."""
    n = lambda digits: str(rng.randrange(10 ** (digits - 1), 10**digits))
    return rng.choice((
        f"order {n(4)}-{n(4)}", f"{n(4)}-{n(4)}", f"no. {n(3)}/{n(4)}", f"{n(4)}/{n(4)}/{n(2)}", f"{n(2)} {n(3)} {n(3)}", f"{n(1)}.{n(3)}.{n(3)}", f"{n(2)}.{n(2)}-{n(2)}.{n(2)}",
        f"version {n(1)} . {n(2)} . {n(1)} . {n(1)}", f"{n(1)}, {n(1)}, {n(2)}, {n(2)}", f"{n(2)},{n(2)},{n(2)},{n(2)}", f"{n(1)} @ {n(1)}.{n(2)} each", f"seen (at) {n(2)}.{n(2)} noon",
    ))


def examples(text: str) -> list[tuple[int, bool, list[float]]]:
    """Labelled proposals (kind, whether right, features) for what the strict patterns miss.

    Right ones are strict matches rewritten in looser forms, in their own context. For each match the text also gets
    eight look-alikes between its other words, and what is proposed there is wrong. Numbers that the
    text has itself may be either and are left out.
    """
    out, plain = [], plain_spans(text)
    for kind, a, b in plain:
        placed = [(kind, text[max(0, a - 90) : a], loose_form(kind, text[a:b], k), text[b : b + 90]) for k in range(4 if kind == 3 else 3)]
        rng = random.Random(a + b)
        for _ in range(8):
            at = text.find(" ", rng.randrange(len(text)))
            if at >= 0:
                placed.append((None, text[max(0, at - 90) : at + 1], look_alike(rng), text[at : at + 90]))
        for right, before, value, after in placed:
            near, start, end = before + value + after, len(before), len(before) + len(value)
            out += [(s[0], s[0] == right, features(near, s)) for s in proposals(near) if s[1] < end and start < s[2]]
    return out


def learn(docs: DataFrame, most: int = 2_500) -> Trees:
    """Fit the trees on up to ``most`` right and as many wrong examples of each kind, from all documents."""
    def run(batches):
        for batch in batches:
            found = [x for text in batch.column(0) for x in examples(text.as_py() or "")]
            kind, right, row = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(kind, pa.int32()), pa.array(right, pa.bool_()),
                                              pa.array([[*map(float, r)] for r in row], pa.list_(pa.float64()))], ["kind", "good", "row"])

    found = saved(docs.select("text").mapInArrow(run, "kind int, good boolean, row array<double>"))
    order = F.xxhash64("row"), "row"
    each = [found.where((F.col("kind") == k) & (F.col("good") == good)).orderBy(*order).limit(most) for k in range(len(KINDS)) for good in (True, False)]
    rows = sorted((tuple(r.row), r.good) for r in reduce(DataFrame.unionByName, each).collect())
    # Held-out rows are every fifth one, so the rows must not follow any order.
    at = np.random.default_rng(2).permutation(len(rows))
    return boost(np.array([rows[k][0] for k in at]).reshape(-1, N_FEATURES), np.array([rows[k][1] for k in at], float))


def all_spans(texts: list[str], trees: Trees) -> list[list[tuple[int, int, int, bool]]]:
    """Each text's spans by kind and start, with a flag for plain ones. A proposal is dropped where it
    overlaps a plain span or a proposal of higher score."""
    plain = [plain_spans(t) for t in texts]
    extra = [(k, s) for k, t in enumerate(texts) for s in proposals(t)
             if trees.thresholds[s[0]] <= 1 and not any(a < s[2] and s[1] < b for _, a, b in plain[k])]
    out = [[(*s, True) for s in spans] for spans in plain]
    if extra:
        score = trees.score(np.array([features(texts[k], s) for k, s in extra], float))
        for i in np.argsort(-score, kind="stable").tolist():
            k, s = extra[i]
            if score[i] >= trees.thresholds[s[0]] and not any(a < s[2] and s[1] < b for _, a, b, _ in out[k]):
                out[k].append((*s, False))
    return [sorted(spans) for spans in out]


def redact(text: str, spans: list[tuple[int, int, int, bool]]) -> str:
    """The text with each stretch of personal data replaced by its kind in angle brackets."""
    parts, end = [], 0
    for kind, a, b, _ in sorted(spans, key=lambda s: (s[1], -s[2])):
        if a >= end:
            parts += [text[end:a], f"<{KINDS[kind]}>"]
        end = max(end, b)
    return "".join([*parts, text[end:]])


def find_personal_data(docs: DataFrame, keep: tuple[str, ...] = ("doc_id",), trees: Trees | None = None) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns, ``spans`` (kind, start, end in code points, and
    whether a strict pattern found it) and ``clean_text``, redacted (null where nothing was found).

    A null or empty text has no spans, repeated rows are searched each, and a text's length doesn't matter.
    ``trees`` are learnt from ``docs`` unless given.
    """
    shared = docs.sparkSession.sparkContext.broadcast(trees or learn(docs))

    def compute(texts):
        spans = all_spans(texts, shared.value)
        return [[[dict(zip(("kind", "start", "end", "plain"), (KINDS[k], *rest))) for k, *rest in s] for s in spans],
                [redact(t, s) if s else None for t, s in zip(texts, spans)]]

    return map_texts(docs, compute, "spans array<struct<kind:string,start:int,end:int,plain:boolean>>, clean_text string", keep, at_once=1 << 20)


def joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def is_kind(kind: str):
    return lambda span: F.when(span["kind"] == kind, 1)


def personal_data_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of strictly matched items of each kind per document, a digest of them, and all spans found."""
    found = find_personal_data(read(spark, data_dir, "documents"))
    plain = F.filter("spans", lambda s: s["plain"])
    counts = [F.size(F.array_compact(F.transform(plain, is_kind(k)))).cast("long").alias(f"n_{k}") for k in KINDS]
    return found.select("doc.doc_id", *counts, F.sha2(joined(plain), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
