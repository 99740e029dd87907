"""Text quality by a small byte-level convolutional network.

Every text is cut into overlapping chunks of its UTF-8 bytes that cover all of
it. Learned filters slide over the bytes of a chunk, their mean responses feed
a small dense layer, the strongest response of each unit over all chunks is
kept, and a logistic unit turns those maxima into one probability. One chunk
of junk can thus mark a text however long the text is.

The network is trained in numpy on a bounded sample of labelled rows and its
weights (about 20 kB) are sent to the tasks that score the documents.

An empty or null text is scored like a text of one padding chunk. A null id
stays null, repeated rows are scored one by one, and an empty table gives an
empty result.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelstat.llm.arrow import add_columns
from panelstat.llm.words import utf8_column

#: Bytes of half a chunk; chunks are two halves long and overlap by one.
HALF = 256
#: Bytes that a filter sees, numbers that describe a byte, filters, dense units.
WIDTH, DEPTH, FILTERS, UNITS = 5, 8, 16, 24
#: Labelled rows of each class that a network is fitted on at most.
SAMPLE_PER_CLASS = 1200
#: Longest text, in bytes, that a network is fitted on as a whole; of longer ones it sees
#: so many pieces of so many bytes, spread evenly from start to end. Scoring reads all.
FIT_BYTES, FIT_PIECES, FIT_PIECE = 20_000, 9, 8 * HALF


@dataclass
class Halves:
    """Rows cut into halves of chunks: padded bytes, true lengths, first half of each row."""

    bytes: np.ndarray
    lengths: np.ndarray
    starts: np.ndarray


def cut(raw: np.ndarray, offsets: np.ndarray) -> Halves:
    """Cut rows into halves of ``HALF`` bytes, each followed by the bytes its last filters see."""
    sizes = np.diff(offsets)
    counts = np.maximum(1, -(-sizes // HALF))
    starts = np.concatenate([[0], np.cumsum(counts)])
    row = np.repeat(np.arange(len(sizes)), counts)
    begin = offsets[row] + (np.arange(starts[-1]) - starts[row]) * HALF
    end = offsets[row + 1]
    at = begin[:, None] + np.arange(HALF + WIDTH - 1)
    padded = raw[np.minimum(at, len(raw) - 1)] if len(raw) else np.zeros(at.shape, np.uint8)
    padded = np.where(at < end[:, None], padded, 0).astype(np.uint8)
    return Halves(padded, np.clip(end - begin, 1, HALF), starts)


class QualityNetwork:
    """Weights of the network; ``fit`` trains them, ``scores`` applies them."""

    def __init__(self, seed: int = 7) -> None:
        rng = np.random.default_rng(seed)
        scale = lambda *shape, by: (rng.standard_normal(shape) * by).astype(np.float32)
        self.weights = {
            "embed": scale(256, DEPTH, by=0.5),
            "conv": scale(WIDTH * DEPTH, FILTERS, by=(2 / (WIDTH * DEPTH)) ** 0.5 * 1.5),
            "conv_bias": np.zeros(FILTERS, np.float32),
            "dense": scale(FILTERS, UNITS, by=(2 / FILTERS) ** 0.5),
            "dense_bias": np.full(UNITS, 0.1, np.float32),
            "out": scale(UNITS, by=0.2),
            "out_bias": np.zeros(1, np.float32),
        }
        self.centre = np.zeros(FILTERS, np.float32)
        self.spread = np.ones(FILTERS, np.float32)

    def _tables(self) -> tuple[np.ndarray, ...]:
        """What the filters answer to each pair of bytes at taps 0-1 and 2-3, and to a byte at tap 4."""
        w = self.weights
        taps = [w["embed"] @ tap for tap in w["conv"].reshape(WIDTH, DEPTH, FILTERS)]
        pair = lambda a, b: (a[:, None] + b[None]).reshape(-1, FILTERS)
        return pair(taps[0] + w["conv_bias"], taps[1]), pair(taps[2], taps[3]), taps[4]

    def _half_sums(self, halves: Halves, tables: tuple[np.ndarray, ...], step: int = 16) -> np.ndarray:
        """Sums of every filter's responses over each half."""
        sums = np.empty((len(halves.bytes), FILTERS), np.float32)
        response, more = np.empty((2, step, HALF, FILTERS), np.float32)
        for a in range(0, len(sums), step):
            part, lengths = halves.bytes[a : a + step].astype(np.intp), halves.lengths[a : a + step]
            pairs, n = part[:, :-1] * 256 + part[:, 1:], len(part)
            np.take(tables[0], pairs[:, :HALF], 0, out=response[:n], mode="clip")
            for table, seen in ((tables[1], pairs[:, 2 : 2 + HALF]), (tables[2], part[:, 4 : 4 + HALF])):
                np.take(table, seen, 0, out=more[:n], mode="clip")
                response[:n] += more[:n]
            np.maximum(response[:n], 0, out=response[:n])
            inside = (np.arange(HALF) < lengths[:, None]).astype(np.float32)
            sums[a : a + n] = (inside[:, None] @ response[:n])[:, 0]
        return sums

    @staticmethod
    def _partner(starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each half, whether the row goes on after it, and the rows' last halves that
        are chunks by themselves (rows of one half only)."""
        last = np.zeros(starts[-1], bool)
        last[starts[1:] - 1] = True
        return ~last, last

    def _chunks(self, sums: np.ndarray, halves: Halves) -> tuple[np.ndarray, np.ndarray]:
        """Mean responses of each chunk (a half and the next of its row), and chunk lengths."""
        goes_on, _ = self._partner(halves.starts)
        follow = np.append(sums[1:], np.zeros((1, sums.shape[1]), np.float32), 0) * goes_on[:, None]
        more = np.append(halves.lengths[1:], 0) * goes_on
        length = (halves.lengths + more).astype(np.float32)
        return (sums + follow) / length[:, None], length

    def _score_halves(self, halves: Halves, tables: tuple[np.ndarray, ...]) -> np.ndarray:
        w = self.weights
        means, _ = self._chunks(self._half_sums(halves, tables), halves)
        units = np.maximum((means - self.centre) / self.spread @ w["dense"] + w["dense_bias"], 0)
        top = np.maximum.reduceat(units, halves.starts[:-1], 0)
        return 1 / (1 + np.exp(-np.clip(top @ w["out"] + w["out_bias"], -30, 30)))

    def scores(self, raw: np.ndarray, offsets: np.ndarray, slice_bytes: int = 1 << 20) -> np.ndarray:
        """Probability of good quality for each row of a UTF-8 column."""
        out, at, n = np.empty(len(offsets) - 1), 0, len(offsets) - 1
        tables = self._tables()
        while at < n:
            end = int(np.searchsorted(offsets, offsets[at] + slice_bytes, side="right")) - 1
            end = min(max(end, at + 1), n, at + 4096)
            out[at:end] = self._score_halves(cut(raw, offsets[at : end + 1]), tables)
            at = end
        return out

    def _gradients(self, halves: Halves, labels: np.ndarray, weight: np.ndarray) -> dict[str, np.ndarray]:
        w = self.weights
        seen = np.stack([halves.bytes[:, k : k + HALF] for k in range(WIDTH)], 2)
        patches = w["embed"][seen].reshape(-1, WIDTH * DEPTH)
        response = patches @ w["conv"] + w["conv_bias"]
        inside = (np.arange(HALF) < halves.lengths[:, None]).reshape(-1, 1)
        active = (response > 0) & inside
        sums = (response * active).reshape(-1, HALF, FILTERS).sum(1)
        means, length = self._chunks(sums, halves)
        normed = (means - self.centre) / self.spread
        before = normed @ w["dense"] + w["dense_bias"]
        units = np.maximum(before, 0)
        rows = len(labels)
        best = np.stack([a + units[a:b].argmax(0) for a, b in zip(halves.starts[:-1], halves.starts[1:], strict=True)])
        top = units[best, np.arange(UNITS)]
        p = 1 / (1 + np.exp(-np.clip(top @ w["out"] + w["out_bias"], -30, 30)))
        slope = ((p - labels) * weight / rows).astype(np.float32)
        d_before = np.zeros_like(units)
        np.add.at(d_before, (best, np.arange(UNITS)), slope[:, None] * w["out"])
        d_before *= before > 0
        d_means = d_before @ w["dense"].T / self.spread / length[:, None]
        goes_on, _ = self._partner(halves.starts)
        d_sums = d_means.copy()
        d_sums[1:] += (d_means * goes_on[:, None])[:-1]
        d_response = np.repeat(d_sums, HALF, 0) * active
        d_patches = (d_response @ w["conv"].T).reshape(-1, DEPTH)
        where = seen.reshape(-1)
        return {
            "embed": np.stack([np.bincount(where, d_patches[:, k], 256) for k in range(DEPTH)], 1),
            "conv": patches.T @ d_response,
            "conv_bias": d_response.sum(0),
            "dense": normed.T @ d_before,
            "dense_bias": d_before.sum(0),
            "out": top.T @ slope,
            "out_bias": slope.sum(keepdims=True),
        }

    def fit(self, texts: list[bytes], labels: np.ndarray, weight: np.ndarray, epochs: int = 6, batch: int = 24, rate: float = 0.006) -> QualityNetwork:
        """Train by gradient descent with running moments (Adam) on labelled texts."""
        if not texts:
            return self
        def packed(rows: np.ndarray) -> Halves:
            chosen = [texts[i] for i in rows]
            return cut(np.frombuffer(b"".join(chosen), np.uint8), np.concatenate([[0], np.cumsum([len(t) for t in chosen])]))

        rng = np.random.default_rng(11)
        first = packed(rng.permutation(len(texts))[:200])
        means, _ = self._chunks(self._half_sums(first, self._tables()), first)
        self.centre, self.spread = means.mean(0), means.std(0) + np.float32(0.02)
        moment = {k: np.zeros_like(v) for k, v in self.weights.items()}
        square = {k: np.zeros_like(v) for k, v in self.weights.items()}
        steps, total = 0, epochs * -(-len(texts) // batch)
        for _ in range(epochs):
            order = rng.permutation(len(texts))
            for a in range(0, len(order), batch):
                rows = order[a : a + batch]
                grads = self._gradients(packed(rows), labels[rows], weight[rows])
                steps += 1
                now = rate * (1 - steps / (total + 1)) + rate / 50
                for k, g in grads.items():
                    moment[k] = 0.9 * moment[k] + 0.1 * g
                    square[k] = 0.99 * square[k] + 0.01 * g * g
                    step = moment[k] / (1 - 0.9**steps) / (np.sqrt(square[k] / (1 - 0.99**steps)) + 1e-7)
                    self.weights[k] = (self.weights[k] - now * step).astype(np.float32)
        return self


def _fit_bytes(body: Column) -> Column:
    """The bytes of a text that a network is fitted on."""
    raw, size = body.cast("binary"), F.octet_length(body)
    starts = [(F.floor((size - FIT_PIECE) * (i / (FIT_PIECES - 1))) + 1).cast("int") for i in range(FIT_PIECES)]
    return F.when(size <= FIT_BYTES, raw).otherwise(F.concat(*[F.substr(raw, start, F.lit(FIT_PIECE)) for start in starts]))


def fit_quality(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "quality", per_class: int = SAMPLE_PER_CLASS) -> QualityNetwork:
    """Fit a network on at most ``per_class`` different texts of each label (0 or 1), chosen
    by their hash; copies of a text count once, but classes weigh in as often as they occur in ``labels``. Only the
    chosen texts leave their partitions. Without documents of both labels every text
    scores high, low or, without any, one half."""
    body = F.col(text).cast("string")
    measured = docs.where(body.isNotNull()).select(F.col(key).alias("id"), F.xxhash64(body).alias("hash"))
    known = labels.where(F.col(label).isin(0, 1)).select(F.col(key).alias("id"), F.col(label).cast("int").alias("label"))
    rows = measured.join(known, "id")
    counts = {r["label"]: r["n"] for r in rows.groupBy("label").agg(F.count("*").alias("n")).collect()}
    network, total = QualityNetwork(), sum(counts.values())
    if len(counts) < 2:
        network.weights["out"][:] = 0
        network.weights["out_bias"][:] = 0 if not total else 4 if 1 in counts else -4
        return network
    texts = rows.groupBy("label", "hash").agg(F.min("id").alias("id"))
    chosen = [r for k in (0, 1) for r in texts.where(F.col("label") == k).orderBy("hash").limit(per_class).collect()]
    wanted = docs.sparkSession.createDataFrame(chosen, texts.schema)
    found = docs.select(F.col(key).alias("id"), body.alias("body")).join(F.broadcast(wanted), "id").where(F.xxhash64("body") == F.col("hash"))
    # Rows may repeat with their id.
    found = found.select("label", "hash", _fit_bytes(F.col("body")).alias("body")).dropDuplicates(["label", "hash"]).collect()
    found.sort(key=lambda r: (r["label"], r["hash"]))
    truth = np.array([r["label"] for r in found], np.float32)
    seen = np.bincount(truth.astype(int), minlength=2)
    weight = np.sqrt([counts[k] / total * 2 * per_class / max(1, seen[k]) for k in (0, 1)]).astype(np.float32)
    return network.fit([bytes(r["body"]) for r in found], truth, weight[truth.astype(int)])


def score_quality(docs: DataFrame, network: QualityNetwork, keep: list[str] | None = None, text: str = "text", into: str = "score") -> DataFrame:
    """The columns ``keep`` (all by default) of every row and its score in ``into`` (0 to 1, higher is better)."""
    shared = docs.sparkSession.sparkContext.broadcast(network)
    score = lambda body: [pa.array(shared.value.scores(*utf8_column(body)), pa.float64())]
    return add_columns(docs, score, f"{into} double", [text], keep)


def held_out(part: int, parts: int, key: str = "doc_id") -> Column:
    """Whether a row is kept from learning: its key's checksum leaves ``part``."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % parts == part
