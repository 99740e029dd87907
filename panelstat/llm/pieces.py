"""SentencePiece encoding and decoding on the tokenizers library.

A SentencePiece model file is read as the protocol buffer it is, and its
normaliser, space marker, pieces with their scores and byte fallback are
rebuilt as a tokenizer of the ``tokenizers`` library, which encodes whole
batches with several threads. Unigram and BPE models are supported.

Texts are encoded whole. A null text has null pieces, an empty text none.
Strings of control pieces such as ``</s>`` in a text are ordinary text.
"""

from __future__ import annotations

import os
import re
import struct
from dataclasses import dataclass, field
from functools import lru_cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Regex, Tokenizer, decoders, models, normalizers

from panelstat.llm.arrow import add_columns

#: What SentencePiece writes for a space.
MARK = "▁"
#: Kinds of pieces in a model file.
NORMAL, UNKNOWN, CONTROL, USER_DEFINED, UNUSED, BYTE = range(1, 7)
UNIGRAM, BPE = 1, 2
#: Characters of text that are encoded at a time.
BATCH_CHARS = 4_000_000
#: Threads of each task, and distinct words a task remembers before it starts afresh.
THREADS, WORDS_KEPT = 2, 400_000
#: Words that are encoded as one string.
RUN = 64


def _fields(data: bytes):
    """Field numbers and values of a protocol buffer message; numbers stay as they are stored."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = data[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(data):
        key = varint()
        kind = key & 7
        if kind == 0:
            yield key >> 3, varint()
        else:
            size = varint() if kind == 2 else {1: 8, 5: 4}[kind]
            yield key >> 3, data[at : at + size]
            at += size


@dataclass
class PieceModel:
    """What a SentencePiece model file says."""

    pieces: list[tuple[str, float, int]] = field(default_factory=list)
    kind: int = UNIGRAM
    byte_fallback: bool = False
    charsmap: bytes = b""
    dummy_prefix: bool = True
    squeeze_spaces: bool = True
    mark_spaces: bool = True

    @classmethod
    def parse(cls, data: bytes) -> PieceModel:
        model = cls()
        for number, value in _fields(data):
            if number == 1:
                piece = {1: b"", 2: b"\0\0\0\0", 3: NORMAL} | dict(_fields(value))
                model.pieces.append((piece[1].decode(), struct.unpack("<f", piece[2])[0], piece[3]))
            elif number == 2:
                trainer = dict(_fields(value))
                model.kind, model.byte_fallback = trainer.get(3, UNIGRAM), bool(trainer.get(35, 0))
            elif number == 3:
                rules = dict(_fields(value))
                model.charsmap = rules.get(2, b"")
                model.dummy_prefix, model.squeeze_spaces, model.mark_spaces = (bool(rules.get(k, 1)) for k in (3, 4, 5))
        return model


def _merges(model: PieceModel) -> list[tuple[str, str]]:
    """Every way to join two pieces into a third, the best-scored result first."""
    usable = {text for text, _, kind in model.pieces if kind in (NORMAL, USER_DEFINED)}
    ranked = sorted((-score, i, text) for i, (text, score, kind) in enumerate(model.pieces) if kind == NORMAL and len(text) > 1)
    return [(text[:k], text[k:]) for _, _, text in ranked for k in range(1, len(text)) if text[:k] in usable and text[k:] in usable]


def build_tokenizer(model: PieceModel) -> Tokenizer:
    """A tokenizer that gives the ids of the SentencePiece model."""
    texts = [text for text, _, _ in model.pieces]
    unknown = next((i for i, piece in enumerate(model.pieces) if piece[2] == UNKNOWN), None)
    if model.kind == UNIGRAM:
        core = models.Unigram([(text, score) for text, score, _ in model.pieces], unknown, model.byte_fallback)
    elif model.kind == BPE:
        core = models.BPE(
            {text: i for i, text in enumerate(texts)}, _merges(model), cache_capacity=0,
            unk_token=None if unknown is None else texts[unknown], fuse_unk=True, byte_fallback=model.byte_fallback,
        )
    else:
        raise ValueError(f"SentencePiece models of kind {model.kind} are neither unigram nor BPE")
    tokenizer = Tokenizer(core)
    steps = [normalizers.Precompiled(model.charsmap)] if model.charsmap else []
    if model.squeeze_spaces:
        steps += [normalizers.Replace(Regex("^ +| +$"), ""), normalizers.Replace(Regex(" {2,}"), " ")]
    if model.dummy_prefix:
        steps.append(normalizers.Prepend(" "))
    if model.mark_spaces:
        steps.append(normalizers.Replace(" ", MARK))
    tokenizer.normalizer = normalizers.Sequence(steps)
    strip = [decoders.Strip(" ", 1, 0)] if model.dummy_prefix else []
    tokenizer.decoder = decoders.Sequence([decoders.Replace(MARK, " "), decoders.ByteFallback(), decoders.Fuse(), *strip])
    return tokenizer


class BatchEncoder:
    """Encodes batches of texts. Where no piece of the model goes on after a space that
    follows a letter, words do not influence each other: then each distinct word of a
    batch is encoded and decoded once, and texts are put together from their words."""

    def __init__(self, data: bytes) -> None:
        os.environ["TOKENIZERS_PARALLELISM"] = "true"
        os.environ.setdefault("RAYON_NUM_THREADS", str(THREADS))
        self.model = PieceModel.parse(data)
        self.tokenizer = build_tokenizer(self.model)
        marks = [text.replace(MARK, " ") for text, _, kind in self.model.pieces if kind != CONTROL]
        self.by_word = self.model.mark_spaces and not any(" " in text.lstrip(" ") for text in marks)
        self.parts = Tokenizer(self.tokenizer.model)
        self.parts.decoder = decoders.Sequence([decoders.ByteFallback(), decoders.Fuse()])
        self.charsmap = normalizers.Precompiled(self.model.charsmap) if self.model.charsmap else None
        self.opens = np.array([text.startswith(MARK) for text, _, _ in self.model.pieces])
        self.letters = np.array([kind in (NORMAL, USER_DEFINED) for _, _, kind in self.model.pieces])
        self.forget()

    def forget(self) -> None:
        """Drop the words seen so far: their numbers, ids, ids' counts and whether they decode back."""
        self.seen: dict[str, int] = {}
        self.ids, self.sizes, self.good = np.zeros(0, np.int32), np.zeros(0, np.int64), np.zeros(0, bool)

    def look_up(self, words: list[str]) -> np.ndarray:
        """Numbers of distinct words; those not seen before are encoded first."""
        if len(self.seen) > WORDS_KEPT:
            self.forget()
        new = [word for word in words if word not in self.seen]
        # A piece that starts with a mark starts a word, so such words are encoded in runs and told apart after.
        plain = [word for word in new if word[0] == MARK and MARK not in word[1:] and len(word) > 1]
        other = sorted(set(new).difference(plain))
        runs = ["".join(plain[a : a + RUN]) for a in range(0, len(plain), RUN)]
        found = [x.ids for x in self.parts.encode_batch_fast(runs + other, add_special_tokens=False)]
        ids = np.fromiter(chain.from_iterable(found), np.int32)
        split = sum(map(len, found[: len(runs)]))
        starts = np.append(np.flatnonzero(self.opens[ids[:split]]), split)
        sizes = np.append(np.diff(starts), [len(x) for x in found[len(runs) :]]).astype(np.int64)
        every, ends = plain + other, np.append(0, np.cumsum(sizes))
        # Pieces of letters join up to their word; only bytes and unknown pieces need decoding to tell.
        doubtful = np.flatnonzero(np.diff(np.append(0, np.cumsum(~self.letters[ids]))[ends]))
        back = self.parts.decode_batch([ids[ends[i] : ends[i + 1]].tolist() for i in doubtful], skip_special_tokens=False)
        good = np.ones(len(every), bool)
        good[doubtful] = [every[i] == text for i, text in zip(doubtful, back, strict=True)]
        self.seen.update(zip(every, range(len(self.seen), len(self.seen) + len(new)), strict=True))
        self.good, self.sizes, self.ids = np.append(self.good, good), np.append(self.sizes, sizes), np.append(self.ids, ids)
        return np.fromiter(map(self.seen.__getitem__, words), np.int64, len(words))

    def normalised(self, text: str) -> str:
        """The text as the model sees it, with its spaces marked."""
        if self.charsmap:
            text = self.charsmap.normalize_str(text)
        if self.model.squeeze_spaces:
            text = SPACES.sub(" ", text.strip(" "))
        text = " " + text if self.model.dummy_prefix and text else text
        return text.replace(" ", MARK)

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All ids in a row, the number of ids of each text, and whether decoding gives the text back."""
        if not self.by_word:
            found = [x.ids for x in self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            back = self.tokenizer.decode_batch(found, skip_special_tokens=False)
            ids = np.array([i for x in found for i in x], np.int32)
            return ids, np.array([len(x) for x in found], np.int64), np.array([a == b for a, b in zip(texts, back, strict=True)], bool)
        words: list[str] = []
        ends = []
        for text in texts:
            words += WORDS.findall(self.normalised(text))
            ends.append(len(words))
        code, distinct = pd.factorize(np.array(words, object))
        code = self.look_up(list(distinct))[code]
        size, flat = self.sizes, self.ids
        of_word = size[code]
        last = np.cumsum(of_word)
        ids = flat[np.arange(last[-1] if len(last) else 0) + np.repeat((np.cumsum(size) - size)[code] - last + of_word, of_word)]
        bounds = np.append(0, ends)
        count = np.diff(np.append(0, last)[bounds])
        bad = np.diff(np.append(0, np.cumsum(~self.good[code]))[bounds])
        plain = np.array([MARK not in text for text in texts], bool)
        if self.charsmap or self.model.squeeze_spaces:
            plain &= np.array([self.normalised(x).replace(MARK, " ")[self.model.dummy_prefix :] == x for x in texts], bool)
        return ids, count, (bad == 0) & plain


#: Words with the spaces before them.
WORDS = re.compile(f"{MARK}*[^{MARK}]+|{MARK}+")
SPACES = re.compile(" {2,}")


@lru_cache(maxsize=2)
def _encoder(data: bytes) -> BatchEncoder:
    return BatchEncoder(data)


def encode_texts(data: bytes, column: pa.Array) -> list[pa.Array]:
    """Ids of every text and whether decoding them gives the text back."""
    body = column.to_pylist()
    ends = np.cumsum([len(x or "") for x in body])
    cuts = [0, *(np.flatnonzero(np.diff(ends // BATCH_CHARS)) + 1), len(body)]
    parts = [_encoder(data).encode([x or "" for x in body[a:b]]) for a, b in zip(cuts, cuts[1:])]
    ids, count, same = (np.concatenate(x) for x in zip(*parts, strict=True))
    null = np.array([x is None for x in body], bool)
    offsets = pa.array(np.append(0, np.cumsum(count)), pa.int32(), mask=np.append(null, False))
    return [pa.ListArray.from_arrays(offsets, pa.array(ids, pa.int32())), pa.array(same, pa.bool_(), mask=null)]


def encode_pieces(docs: DataFrame, model_file: str, keep: list[str] | None = None, text: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every row, its ``ids``, and ``round_trip``,
    whether decoding them gives the text back. ``model_file`` is read once, on the driver,
    and sent to the tasks."""
    with open(model_file, "rb") as file:
        data = docs.sparkSession.sparkContext.broadcast(file.read())
    return add_columns(docs, lambda x: encode_texts(data.value, x), "ids array<int>, round_trip boolean", [text], keep)


def decode_pieces(encoded: DataFrame, model_file: str, keep: list[str] | None = None, ids: str = "ids", into: str = "text") -> DataFrame:
    """The columns ``keep`` (all by default) of every row and the text of its ids in ``into``."""
    with open(model_file, "rb") as file:
        data = encoded.sparkSession.sparkContext.broadcast(file.read())

    def decode(column: pa.Array) -> list[pa.Array]:
        rows = column.to_pylist()
        texts = _encoder(data.value).tokenizer.decode_batch([x or [] for x in rows], skip_special_tokens=False)
        return [pa.array([None if x is None else text for x, text in zip(rows, texts, strict=True)], pa.string())]

    return add_columns(encoded, decode, f"{into} string", [ids], keep)
