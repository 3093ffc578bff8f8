"""Masked pseudo-likelihood scores from a small bidirectional window network.

Texts are spelt in units: frequent words, frequent pieces of the other words, and
single bytes.  So every word has a probability of its own, however rare it is.

The network predicts a unit from the two units on each side of it.  Every
context place has its own embedding of the vocabulary; their sum passes a tanh
and feeds a softmax in two steps, first over groups of units, then over the
units of the group.  A document's score is the sum over all its units of the
log-probability given both sides.

Training covers the whole corpus: every unit of every document is a target once.  Each task trains its own copy from the same start, and the copies
are averaged by Spark, weighted by their targets, parameter by parameter.
"""

from __future__ import annotations

from array import array
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import append_columns, read_table, slices, text_bytes
from bidtrail.sources.storage import cut_lineage

#: Units are numbered group by group; the vocabulary has GROUPS * GROUPS numbers.
GROUPS = 64
VOCABULARY = GROUPS * GROUPS
#: The first numbers are the single bytes; then come at most so many pieces of 2 to PIECE_BYTES bytes, then whole words.
BYTES = 256
PIECES = 1024
PIECE_BYTES = 4
SIDES = (-2, -1, 1, 2)
WIDTH = 16
BATCH = 512
RATE = 0.5
#: Units scored in one step.
STEP_WORDS = 1 << 9

_SHAPES = {"context": (len(SIDES), VOCABULARY + 1, WIDTH), "group": (WIDTH, GROUPS), "group_bias": (GROUPS,),
           "member": (WIDTH, GROUPS), "member_bias": (GROUPS, GROUPS)}
#: By unit, where its embedding stands in an array of pairs of numbers.
_PAIRS = np.arange((VOCABULARY + 1) * WIDTH // 2).reshape(VOCABULARY + 1, -1)


def _unpack(flat: np.ndarray) -> dict[str, np.ndarray]:
    """The network's parts as views of one array of parameters."""
    parts, at = {}, 0
    for name, shape in _SHAPES.items():
        size = int(np.prod(shape))
        parts[name] = flat[at:at + size].reshape(shape)
        at += size
    return parts


N_PARAMETERS = sum(int(np.prod(shape)) for shape in _SHAPES.values())


def _counted(counts: Counter) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(counts.keys(), pa.binary()), pa.array(counts.values(), pa.int64())],
                                      names=["word", "n"])


def _pieces(words: list[tuple[bytes, int]]) -> Iterator[pa.RecordBatch]:
    """The pieces of 2 to PIECE_BYTES bytes of counted words, which begin with their only space, and how often they occur."""
    if not words:
        return
    text = np.frombuffer(b"".join(word for word, _ in words), np.uint8)
    weight = np.repeat([n for _, n in words], [len(word) for word, _ in words])
    code, inside = text.astype(np.uint32), np.ones(text.size, bool)
    for size in range(2, PIECE_BYTES + 1):
        # A piece that would reach into the next word has a space after its first byte.
        last = text[size - 1:]
        code = code[:last.size] | last.astype(np.uint32) << np.uint32(8 * (size - 1))
        inside = inside[:last.size] & (last != ord(" "))
        counts = pa.table({"code": code[inside], "n": weight[:last.size][inside]}).group_by(
            "code", use_threads=False).aggregate([("n", "sum")])
        codes = counts["code"].to_numpy().astype("<u4").tobytes()
        yield pa.RecordBatch.from_arrays([pa.array([codes[at:at + size] for at in range(0, len(codes), 4)], pa.binary()),
                                          counts["n_sum"].combine_chunks()], names=["word", "n"])


def learn_vocabulary(docs: DataFrame) -> tuple[list[bytes], np.ndarray]:
    """The units by number, and how often each number occurs in all documents.

    A unit that begins a word begins with a space.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = Counter()
        for batch in slices(batches, "text"):
            for text in text_bytes(batch, "text"):
                words.update((text or b"").split())
            if len(words) > 300_000:
                yield _counted(words)
                words = Counter()
        yield _counted(words)

    counts = cut_lineage(docs.select("text").mapInArrow(count, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n")))
    top = [b" " + r.word for r in counts.orderBy(F.desc("n"), "word").limit(VOCABULARY - BYTES - PIECES).collect()]
    known = frozenset(top)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            words = [(b" " + word, n) for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist())]
            yield from _pieces([(word, n) for word, n in words if word not in known])

    pieces = counts.mapInArrow(cut, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))
    # A piece is worth the bytes that it saves.
    best = pieces.orderBy(F.desc(F.col("n") * (F.length("word") - 1)), "word").limit(PIECES + len(top)).collect()
    vocabulary = [bytes([i]) for i in range(BYTES)] + [bytes(r.word) for r in best if r.word not in known][:PIECES] + top

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers, total = Numbers(vocabulary), np.zeros(VOCABULARY, np.int64)
        for batch in batches:
            for word, n in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                for number in memoryview(numbers[word]).cast("H"):
                    total[number] += n
        used = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(used), pa.array(total[used])], names=["number", "n"])

    frequency = np.zeros(VOCABULARY)
    for number, n in counts.mapInArrow(spell, "number long, n long").groupBy("number").agg(F.sum("n")).collect():
        frequency[number] = n
    return vocabulary, frequency


def _start(frequency: np.ndarray) -> np.ndarray:
    """Small random embeddings, and biases that give every unit its frequency."""
    flat = np.random.default_rng(0).normal(0, 0.1, N_PARAMETERS).astype(np.float32)
    parts, smooth = _unpack(flat), (frequency + 1).reshape(GROUPS, GROUPS)
    parts["group_bias"][:] = np.log(smooth.sum(axis=1) / smooth.sum())
    parts["member_bias"][:] = np.log(smooth / smooth.sum(axis=1, keepdims=True))
    return flat


class Numbers(dict):
    """The numbers of each word's units, as 16-bit integers; they are kept as words come up, some hundred thousand at a time."""

    def __init__(self, vocabulary: list[bytes]):
        super().__init__()
        self.units = {unit: i for i, unit in enumerate(vocabulary)}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) > 300_000:
            self.clear()
        spaced, find, numbers, at = b" " + word, self.units.get, array("H"), 0
        whole = find(spaced)
        if whole is not None:
            numbers.append(whole)
            at = len(spaced)
        while at < len(spaced):
            size = PIECE_BYTES
            while (number := find(spaced[at:at + size])) is None:
                size -= 1
            numbers.append(number)
            at += size
        self[word] = numbers.tobytes()
        return self[word]

    def of(self, text: bytes | None) -> np.ndarray:
        return np.frombuffer(b"".join(map(self.__getitem__, (text or b"").split())), np.uint16)


def _windows(*texts: np.ndarray) -> np.ndarray:
    """The numbers around each unit of the texts in turn; beyond its text stands ``VOCABULARY``."""
    gap = np.full(2, VOCABULARY, np.uint16)
    spaced = np.concatenate([gap, *(part for ids in texts for part in (ids, gap))])
    units = np.flatnonzero(spaced != VOCABULARY)
    return np.stack([spaced.take(units + side) for side in SIDES]).T


def _hidden(net: dict[str, np.ndarray], around: np.ndarray) -> np.ndarray:
    total = net["context"][0].take(around[:, 0], axis=0)
    for side in range(1, len(SIDES)):
        total += net["context"][side].take(around[:, side], axis=0)
    return np.tanh(total, out=total)


def _logits(net: dict[str, np.ndarray], hidden: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Per unit the logits of all groups, and those of all units of its group."""
    groups, members = hidden @ net["group"], hidden @ net["member"]
    groups += net["group_bias"]
    members += net["member_bias"].take(group, axis=0)
    return groups, members


def _exp(logits: np.ndarray) -> np.ndarray:
    """The exponentials in place; numpy finds powers of two in half the time."""
    logits *= np.float32(np.log2(np.e))
    return np.exp2(logits, out=logits)


def _sums(exponentials: np.ndarray) -> np.ndarray:
    """The sum of each row; a product with ones adds short rows faster than ``sum``."""
    return exponentials @ np.ones(GROUPS, np.float32)


def log_probabilities(net: dict[str, np.ndarray], around: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Per unit its log-probability given the units on both sides."""
    out = np.zeros(ids.size, np.float64)
    for at in range(0, ids.size, STEP_WORDS):
        chosen = np.divmod(ids[at:at + STEP_WORDS].astype(np.int64), GROUPS)
        first = np.arange(0, GROUPS * chosen[0].size, GROUPS)
        for own, logits in zip(chosen, _logits(net, _hidden(net, around[at:at + STEP_WORDS]), chosen[0])):
            out[at:at + STEP_WORDS] += logits.reshape(-1)[first + own]
            # The hidden layer lies between -1 and 1, which keeps the exponentials in range.
            out[at:at + STEP_WORDS] -= np.log(_sums(_exp(logits)))
    return out


def _learn(net: dict[str, np.ndarray], around: np.ndarray, target: np.ndarray) -> None:
    """One step of gradient descent on a batch of masked units."""
    group, member = np.divmod(target, GROUPS)
    hidden = _hidden(net, around)
    rate = np.float32(RATE / target.size)
    first, slope_h = np.arange(0, GROUPS * target.size, GROUPS), np.zeros_like(hidden)
    for name, own, slope in zip(("group", "member"), (group, member), _logits(net, hidden, group)):
        # The slope of a unit's logits is its row times its factor, which is cheaper to apply to narrower arrays.
        sums = _sums(_exp(slope))
        slope.reshape(-1)[first + own] -= sums
        factor = -rate / sums
        slope_h += (slope @ np.ascontiguousarray(net[name].T)) * factor[:, None]
        net[name] += (hidden * factor[:, None]).T @ slope
        if name == "group":
            net["group_bias"] += factor @ slope
        else:
            in_group = np.zeros((GROUPS, target.size), np.float32)
            in_group[group, np.arange(target.size)] = factor
            net["member_bias"] += in_group @ slope
    # Units are rare in a batch, so their embeddings take the sum of their slopes at a fixed rate.
    slope_h *= (1 - hidden**2) * (np.float32(0.05) / rate)
    # Two neighbouring numbers are added as one complex number, which halves the additions to single places.
    slope_h = slope_h.view(np.complex64).ravel()
    for side, context in enumerate(net["context"]):
        np.add.at(context.reshape(-1).view(np.complex64), _PAIRS.take(around[:, side], axis=0).ravel(), slope_h)


def train(docs: DataFrame, vocabulary: list[bytes], frequency: np.ndarray) -> np.ndarray:
    """The averaged parameters after one pass over all documents."""
    start = _start(frequency)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        flat, seen, waiting, held = start.copy(), 0, [], 0
        numbers = Numbers(vocabulary)
        net = _unpack(flat)

        def learn() -> None:
            around, target = _windows(*waiting), np.concatenate(waiting)
            order = np.random.default_rng(target.size).permutation(target.size)
            for at in range(0, target.size, BATCH):
                batch = order[at:at + BATCH]
                _learn(net, around.T.take(batch, axis=1).T.astype(np.int64), target.take(batch).astype(np.int64))

        for batch in slices(batches, "text"):
            for text in text_bytes(batch, "text"):
                ids = numbers.of(text)
                if ids.size:
                    waiting.append(ids)
                    held += ids.size
                if held >= 200_000:
                    learn()
                    seen, waiting, held = seen + held, [], 0
        if waiting:
            learn()
        if seen + held:
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(flat.size, dtype=np.int32)), pa.array(flat.astype(np.float64) * (seen + held)),
                 pa.array(np.full(flat.size, float(seen + held)))], names=["i", "total", "weight"])

    copies = docs.select("text").mapInArrow(run, "i int, total double, weight double")
    means = copies.groupBy("i").agg((F.sum("total") / F.sum("weight")).cast("float").alias("mean")).toPandas()
    start[means["i"].to_numpy()] = means["mean"].to_numpy()
    return start


def with_scores(docs: DataFrame, vocabulary: list[bytes], parameters: np.ndarray) -> DataFrame:
    """``docs`` and ``n_tokens`` (words), ``log_likelihood`` (the sum) and ``mean_log_likelihood`` (per word).

    Texts without words, null ones included, have sum 0 and a null mean.
    Columns named like the new ones are replaced.
    """
    def run(batch: pa.RecordBatch) -> list[pa.Array]:
        net, numbers = _unpack(parameters), Numbers(vocabulary)
        texts = text_bytes(batch, "text")
        ids = [numbers.of(text) for text in texts]
        words = [len((text or b"").split()) for text in texts]
        before = np.concatenate([[0.0], np.cumsum(log_probabilities(net, _windows(*ids), np.concatenate(ids)))])
        ends = np.cumsum([own.size for own in ids])
        sums = [float(before[end] - before[end - own.size]) for end, own in zip(ends, ids)]
        return [pa.array(words, pa.int64()), pa.array(sums, pa.float64()),
                pa.array([total / n if n else None for total, n in zip(sums, words)], pa.float64())]

    return append_columns(docs, "text", "n_tokens long, log_likelihood double, mean_log_likelihood double", run)


def run_masked_lm(spark: SparkSession, root: str) -> DataFrame:
    """Pseudo-log-likelihood of every document under a network trained on all of them."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    vocabulary, frequency = learn_vocabulary(docs)
    return with_scores(docs, vocabulary, train(docs, vocabulary, frequency)).drop("text")
