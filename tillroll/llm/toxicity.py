"""Toxicity of documents from a bidirectional gated recurrent network with attention pooling.

A word's input is a learned vector of the word next to the average of its character n-grams' vectors.
The network reads overlapping windows of words, attention pools the states of a window, and a document
scores as high as its worst window. Training (backpropagation in numpy) uses a bounded sample of
labelled documents; which window makes a document toxic is re-estimated as training goes on.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillroll.llm.common import bucket_of, map_texts, ranges, read
from tillroll.llm.subwords import labelled_sample, subwords

BUCKETS = 1 << 18
#: Words of a window, and how far the next window starts behind it.
WINDOW, STRIDE = 24, 16
HIDDEN, WORD_DIM, CHAR_DIM = 8, 4, 4
CACHED = 100_000
#: New words that a worker reads, and bytes of text that it scores, at a time.
NEW_WORDS, TEXT_BYTES = 10_000, 1 << 20
BLOCK = 1024
#: Subwords that training handles at a time.
PARTS = 1 << 20


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 * np.tanh(0.5 * x) + 0.5


def outer(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Sum of outer products over all steps and windows."""
    return left.reshape(-1, left.shape[-1]).T @ right.reshape(-1, right.shape[-1])


def windows(sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Word positions of all windows of texts laid end to end (-1: padding), and each window's text.

    Every word is in a window; the last window of a text ends with it. A text without words has one
    window of padding.
    """
    sizes = np.asarray(sizes, np.int64)
    count = np.maximum(0, -(-(sizes - WINDOW) // STRIDE)) + 1
    text = np.repeat(np.arange(len(sizes)), count)
    first = np.minimum(ranges(np.zeros(len(sizes)), count) * STRIDE, np.maximum(sizes - WINDOW, 0)[text])
    place = first[:, None] + np.arange(WINDOW)
    begin = np.cumsum(sizes) - sizes
    return np.where(place < sizes[text, None], place + begin[text, None], -1), text


@dataclass
class Network:
    """Parameters of the network; each gate block is ordered update, reset, candidate."""

    word: np.ndarray
    char: np.ndarray
    weights: dict[str, np.ndarray]

    @staticmethod
    def new(rng: np.random.Generator) -> "Network":
        def normal(*shape):
            return rng.normal(0, 0.3, shape).astype(np.float32)

        size = WORD_DIM + CHAR_DIM
        weights = {f"{k}{d}": normal(*s) for d in "fb" for k, s in
                   (("input", (size, 3 * HIDDEN)), ("gates", (HIDDEN, 2 * HIDDEN)), ("state", (HIDDEN, HIDDEN)))}
        weights |= {"biasf": np.zeros(3 * HIDDEN, np.float32), "biasb": np.zeros(3 * HIDDEN, np.float32),
                    "look": normal(2 * HIDDEN, HIDDEN), "pick": normal(HIDDEN), "out": normal(2 * HIDDEN),
                    "shift": np.full(1, -1, np.float32)}
        return Network(0.05 * normal(BUCKETS, WORD_DIM), 0.05 * normal(BUCKETS, CHAR_DIM), weights)

    def inputs(self, owner: np.ndarray, bucket: np.ndarray, count: int) -> np.ndarray:
        """Input vectors of ``count`` words from their subwords, the first of which is the word itself."""
        grams, chars = np.zeros(count), np.zeros((CHAR_DIM, count))
        for at in range(count, len(owner), PARTS):
            mine, vectors = owner[at : at + PARTS], self.char[bucket[at : at + PARTS]]
            grams += np.bincount(mine, minlength=count)
            for k in range(CHAR_DIM):
                chars[k] += np.bincount(mine, vectors[:, k], count)
        return np.hstack([self.word[bucket[:count]], (chars / np.maximum(grams, 1)).T]).astype(np.float32)

    def read(self, gates: np.ndarray, way: str) -> tuple[np.ndarray, list]:
        """States [step, window, HIDDEN] for the words' share of the gates [step, window, 3 * HIDDEN]."""
        state = np.zeros((gates.shape[1], HIDDEN), np.float32)
        states, kept = np.empty((*gates.shape[:2], HIDDEN), np.float32), []
        recur, own = self.weights["gates" + way], self.weights["state" + way]
        for t in range(len(gates)) if way == "f" else reversed(range(len(gates))):
            both = sigmoid(gates[t, :, : 2 * HIDDEN] + state @ recur)
            update, reset = both[:, :HIDDEN], both[:, HIDDEN:]
            fresh = np.tanh(gates[t, :, 2 * HIDDEN :] + (reset * state) @ own)
            kept.append((t, state, update, reset, fresh))
            state = state + update * (fresh - state)
            states[t] = state
        return states, kept

    def attend(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        look = np.tanh(states @ self.weights["look"])
        share = np.exp(look @ self.weights["pick"])
        share /= share.sum(axis=0)
        pooled = (states * share[:, :, None]).sum(axis=0)
        return look, share, pooled, pooled @ self.weights["out"] + self.weights["shift"]

    def gates(self, inputs: np.ndarray) -> np.ndarray:
        """Each word's share of the gates of both directions, and a last row for padding."""
        padded = np.vstack([inputs, np.zeros((1, inputs.shape[1]), np.float32)])
        return np.hstack([padded @ self.weights["input" + way] + self.weights["bias" + way] for way in "fb"])

    def logits(self, gates: np.ndarray, place: np.ndarray) -> np.ndarray:
        """Scores of windows, given rows of ``gates``; the same network as read() and attend(), laid out
        with windows last, which suits long arrays."""
        w, out = {k: np.ascontiguousarray(v.T) for k, v in self.weights.items()}, np.empty(len(place), np.float32)
        for k in range(0, len(place), BLOCK):
            at = place[k : k + BLOCK].T
            each = gates.take(at.ravel(), axis=0, mode="wrap").reshape(*at.shape, -1)
            states = np.empty((WINDOW, 2 * HIDDEN, at.shape[1]), np.float32)
            for way, half, steps in (("f", 0, range(WINDOW)), ("b", 1, reversed(range(WINDOW)))):
                state = np.zeros((HIDDEN, at.shape[1]), np.float32)
                for t in steps:
                    now = np.ascontiguousarray(each[t, :, 3 * HIDDEN * half : 3 * HIDDEN * (half + 1)].T)
                    both = now[: 2 * HIDDEN] + w["gates" + way] @ state
                    both *= 0.5
                    np.tanh(both, out=both)
                    both += 1
                    both *= 0.5
                    fresh = w["state" + way] @ (both[HIDDEN:] * state)
                    fresh += now[2 * HIDDEN :]
                    np.tanh(fresh, out=fresh)
                    fresh -= state
                    fresh *= both[:HIDDEN]
                    state = np.add(state, fresh, out=states[t, HIDDEN * half : HIDDEN * (half + 1)])
            share = np.exp(w["pick"] @ np.tanh(w["look"] @ states))
            share /= share.sum(axis=0)
            states *= share[:, None]
            out[k : k + BLOCK] = w["out"] @ states.sum(axis=0) + w["shift"]
        return out

    def gradients(self, x: np.ndarray, label: np.ndarray) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of the mean log loss for inputs [step, window, dim]: of the weights and of ``x``."""
        w, grad = self.weights, {}
        runs = {way: self.read(x @ w["input" + way] + w["bias" + way], way) for way in "fb"}
        states = np.concatenate([runs[way][0] for way in "fb"], axis=2)
        look, share, pooled, logit = self.attend(states)
        error = (sigmoid(logit) - label) / len(label)
        grad["shift"], grad["out"] = error.sum(keepdims=True), error @ pooled
        back = error[:, None] * w["out"]
        to_share = (states * back).sum(axis=2)
        to_share = share * (to_share - (share * to_share).sum(axis=0))
        grad["pick"] = np.einsum("tn,tnh->h", to_share, look)
        to_look = to_share[:, :, None] * w["pick"] * (1 - look**2)
        grad["look"] = outer(states, to_look)
        to_states = share[:, :, None] * back + to_look @ w["look"].T
        to_x = np.zeros_like(x)
        for way, half in zip("fb", (slice(0, HIDDEN), slice(HIDDEN, None))):
            recur, own = w["gates" + way], w["state" + way]
            grad["gates" + way], grad["state" + way] = np.zeros_like(recur), np.zeros_like(own)
            to_gates = np.empty((*x.shape[:2], 3 * HIDDEN), np.float32)
            carry = np.zeros((x.shape[1], HIDDEN), np.float32)
            for t, before, update, reset, fresh in reversed(runs[way][1]):
                carry = carry + to_states[t, :, half]
                d_fresh = carry * update * (1 - fresh**2)
                d_gated = d_fresh @ own.T
                both = np.hstack([carry * (fresh - before) * update * (1 - update), d_gated * before * reset * (1 - reset)])
                grad["gates" + way] += before.T @ both
                grad["state" + way] += (reset * before).T @ d_fresh
                to_gates[t] = np.hstack([both, d_fresh])
                carry = carry * (1 - update) + d_gated * reset + both @ recur.T
            grad["bias" + way] = to_gates.sum(axis=(0, 1))
            grad["input" + way] = outer(x, to_gates)
            to_x += to_gates @ w["input" + way].T
        return grad, to_x


def contrast(grams: np.ndarray, first: np.ndarray, count: np.ndarray, texts: list[np.ndarray], labels: np.ndarray) -> np.ndarray:
    """How much more often each subword is in toxic documents, scaled by its uncertainty to (-1, 1).

    ``grams`` holds each word's subwords, from ``first`` on; ``texts`` has word numbers. This starts one dimension of
    the vectors, so that training first looks at windows that matter.
    """
    seen = np.zeros((2, BUCKETS))
    for ids, label in zip(texts, labels):
        words = np.unique(ids)
        seen[int(label), np.unique(grams[ranges(first[words], count[words])])] += 1
    clean, toxic = seen + 0.5
    p, q = toxic / (labels.sum() + 1), clean / ((1 - labels).sum() + 1)
    return np.tanh(np.log(p / q) / np.sqrt(1 / toxic + 1 / clean) / 4).astype(np.float32)


def subword_buckets(words: list[bytes], at_once: int = 20_000) -> tuple[np.ndarray, np.ndarray]:
    """Number of the word and bucket of every subword: first the words as a whole, then all n-grams."""
    owners, whole, grams = [np.arange(len(words), dtype=np.int32)], [], []
    for k in range(0, len(words), at_once):
        some = words[k : k + at_once]
        owner, h = subwords(some)
        bucket = (h % np.uint64(BUCKETS)).astype(np.int32)
        whole.append(bucket[: len(some)]), grams.append(bucket[len(some) :])
        owners.append((owner[len(some) :] + k).astype(np.int32))
    return np.concatenate(owners), np.concatenate([*whole, *grams, np.zeros(0, np.int32)])


def train(texts: list[bytes], labels: np.ndarray, rounds: int = 4, rate: float = 0.05, seed: int = 0) -> Network:
    """Alternate between choosing each document's worst window and fitting the network to the chosen
    windows (clean documents also get random ones)."""
    rng = np.random.default_rng(seed)
    net = Network.new(rng)
    if not len(texts):
        return net
    names: dict[bytes, int] = {}
    split = [t.lower().split() for t in texts]
    ids = np.array([names.setdefault(w, len(names)) for t in split for w in t] + [0], np.int64)[:-1]
    sizes = np.array([len(t) for t in split])
    del split
    owner, bucket = subword_buckets(list(names))
    labels = np.asarray(labels, np.float32)
    order = np.argsort(owner, kind="stable").astype(np.int32)
    count = np.bincount(owner, minlength=len(names))
    first = np.cumsum(count) - count
    tilt = contrast(bucket[order], first, count, np.split(ids, np.cumsum(sizes)[:-1]), labels)
    net.word[:, 0], net.char[:, 0] = tilt, tilt
    place, text = windows(sizes)
    place = np.where(place < 0, len(names), np.append(ids, 0)[place]).astype(np.int32)
    speed: dict[str, np.ndarray] = {}

    def step(name: str, value: np.ndarray, grad: np.ndarray, at=slice(None)) -> None:
        if name not in speed:
            speed[name] = np.full_like(value, 1e-6)
        past = speed[name]
        past[at] += grad**2
        value[at] -= rate * grad / np.sqrt(past[at])

    begins = np.searchsorted(text, np.arange(len(sizes)))
    for turn in range(rounds):
        x = net.inputs(owner, bucket, len(names))
        if turn:
            score = net.logits(net.gates(x), place)
        else:
            score = np.append(x[:, 0] + x[:, WORD_DIM], 0)[place].max(axis=1)
        ranked = np.lexsort((score, text))
        worst = ranked[np.append(begins[1:], len(text)) - 1]
        extra = rng.integers(0, len(text), 3 * len(sizes))
        extra = extra[labels[text[extra]] == 0]
        chosen = np.concatenate([worst, extra])
        # One clean word repeated over a whole window stays clean.
        echo = np.repeat(place[extra[::3], rng.integers(WINDOW)][:, None], WINDOW, axis=1)
        grid, target = np.concatenate([place[chosen], echo]), np.append(labels[text[chosen]], np.zeros(len(echo)))
        for _ in range(max(2, 12_000 // len(grid))):
            for some in np.array_split(rng.permutation(len(grid)), -(-len(grid) // 256)):
                used, at = np.unique(grid[some], return_inverse=True)
                real = used[used < len(names)]
                n = len(real)
                parts = order[ranges(first[real], count[real])]
                own = np.repeat(np.arange(n), count[real])
                x = np.zeros((len(used), WORD_DIM + CHAR_DIM), np.float32)
                # The word itself comes first, as inputs() wants it.
                grams = bucket[parts[parts >= len(names)]], own[parts >= len(names)]
                x[:n] = net.inputs(np.append(np.arange(n), grams[1]), np.append(bucket[real], grams[0]), n)
                grad, to_x = net.gradients(x[at.reshape(-1, WINDOW).T], target[some])
                for name, g in grad.items():
                    step(name, net.weights[name], g.astype(np.float32))
                flat, spot = to_x.reshape(-1, x.shape[1]), at.reshape(-1, WINDOW).T.ravel()
                to_used = np.stack([np.bincount(spot, flat[:, k], len(used)) for k in range(x.shape[1])], 1)[:n]
                for name, table, ids_, g in (
                    ("word", net.word, bucket[real], to_used[:, :WORD_DIM]),
                    ("char", net.char, grams[0], to_used[grams[1], WORD_DIM:] / np.bincount(grams[1], minlength=n)[grams[1], None])):
                    found, back = np.unique(ids_, return_inverse=True)
                    g = np.stack([np.bincount(back, g[:, k], len(found)) for k in range(g.shape[1])], 1)
                    step(name, table, 0.1 * g.astype(np.float32), found)
    return net


class Scorer:
    """Scores texts in a worker, remembering each word's share of the gates."""

    def __init__(self, net: Network):
        self.net, self.seen = net, {}

    def __getstate__(self):
        return self.net

    def __setstate__(self, net):
        self.__init__(net)

    def score(self, texts: list[bytes]) -> np.ndarray:
        words, ends = [], [0]
        for text in texts:
            words += text.lower().split()
            ends.append(len(words))
        if len(self.seen) > CACHED or not self.seen:
            self.seen, self.gates = {}, self.net.gates(np.zeros((0, WORD_DIM + CHAR_DIM), np.float32))
        new = list(set(words).difference(self.seen))
        made = [self.gates[:-1]]
        for k in range(0, len(new), NEW_WORDS):
            some = new[k : k + NEW_WORDS]
            owner, h = subwords(some)
            made.append(self.net.gates(self.net.inputs(owner, (h % np.uint64(BUCKETS)).astype(np.int32), len(some)))[:-1])
        # The row for padding stays the last one.
        self.gates = np.concatenate([*made, self.gates[-1:]])
        self.seen.update(zip(new, range(len(self.seen), len(self.seen) + len(new))))
        ids = np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))
        place, text = windows(np.diff(ends))
        score = self.net.logits(self.gates, np.append(ids, -1)[place])
        return sigmoid(np.maximum.reduceat(score, np.searchsorted(text, np.arange(len(texts)))).astype(np.float64))


def score_toxicity(docs: DataFrame, labels: DataFrame, keep: tuple[str, ...] = ("doc_id",), most: int = 3_000) -> DataFrame:
    """Per document: struct ``doc`` of the ``keep`` columns and ``score``, the probability of label 1.

    Learns from the whole texts of at most ``most`` labelled rows outside fold 0 of 5, and scores every window
    of every whole text, however long. A null or empty text scores as one empty window, repeated rows get equal scores.
    """
    sample, _ = labelled_sample(docs, labels, "toxic", 5, 0, (2 * most // 3, most // 3))
    rows = sorted((r.doc_id, bytes(r.text), r.label) for r in sample.collect())
    net = train([t for _, t, _ in rows], np.array([c for _, _, c in rows]))
    scorer = docs.sparkSession.sparkContext.broadcast(Scorer(net))
    return map_texts(docs, lambda texts: [scorer.value.score(texts)], "score double", keep, binary=True, at_once=TEXT_BYTES)


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the fold that no label was learnt from marked."""
    scored = score_toxicity(read(spark, data_dir, "documents"), read(spark, data_dir, "labels"))
    return scored.select("doc.doc_id", (bucket_of("doc.doc_id", 5) == 0).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
