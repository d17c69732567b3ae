"""Remove passages that an earlier document already has, with suffix automata of reference shards.

A suffix automaton holds every passage of its reference texts in linear space and, streamed
through a document, gives at each word the longest passage ending there that the references
also have. Each of its states also knows the earliest document in which its passages occur.

The references grow with the corpus, so one automaton for all of them would fit on no
machine. ``repeats`` first finds where passages may repeat and groups these places by what
they share. Each task then builds the automata of its own shards and streams through them
the parts of documents that can match there, instead of every document through every shard.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.llm.hashing import word_hashes, word_spans
from tillhouse.llm.repeats import covered, keyed, original_id, ranges_of, repeated_windows, small_batches, whole_runs

GRAM = 4
#: References of one automaton; a shard may hold more only if all its passages share a gram.
SHARD_ROWS = 2_000
#: Passages with a common gram that one automaton may hold, some 100 MB.
CROWD = 5_000


class SuffixAutomaton:
    """All passages of a set of texts, each with the smallest number of a text that has it."""

    def __init__(self) -> None:
        self.next: list[dict[bytes, int]] = [{}]
        self.link, self.length, self.earliest = [-1], [0], [1 << 63]

    def _state(self, length: int, following: dict[bytes, int], link: int) -> int:
        self.next.append(following)
        self.link.append(link)
        self.length.append(length)
        self.earliest.append(1 << 63)
        return len(self.link) - 1

    def _split(self, state: int, word: bytes, target: int) -> int:
        """Give the shorter passages of ``target`` that follow ``state`` a state of their own."""
        copy = self._state(self.length[state] + 1, dict(self.next[target]), self.link[target])
        self.link[target] = copy
        while state >= 0 and self.next[state].get(word) == target:
            self.next[state][word] = copy
            state = self.link[state]
        return copy

    def add(self, words: list[bytes], number: int) -> None:
        """Add a text. Call ``finish`` after the last one."""
        last = 0
        for word in words:
            target = self.next[last].get(word)
            if target is None:
                new, state = self._state(self.length[last] + 1, {}, 0), last
                while state >= 0 and word not in self.next[state]:
                    self.next[state][word] = new
                    state = self.link[state]
                if state >= 0:
                    target = self.next[state][word]
                    self.link[new] = target if self.length[target] == self.length[state] + 1 else self._split(state, word, target)
                last = new
            else:
                last = target if self.length[target] == self.length[last] + 1 else self._split(last, word, target)
            self.earliest[last] = min(self.earliest[last], number)

    def finish(self) -> None:
        """Pass the smallest text numbers on to the shorter passages, which occur wherever the longer ones do."""
        for state in np.argsort(self.length)[:0:-1].tolist():
            link = self.link[state]
            self.earliest[link] = min(self.earliest[link], self.earliest[state])

    def repeated(self, words: list[bytes], number: int, width: int) -> list[int]:
        """Starts of the ``width``-word windows that a text with a smaller number has too."""
        state = matched = 0
        out = []
        for end, word in enumerate(words, 1):
            while state and word not in self.next[state]:
                state = self.link[state]
                matched = self.length[state]
            if word in self.next[state]:
                state = self.next[state][word]
                matched += 1
            while self.length[self.link[state]] >= width and state:
                state = self.link[state]
                matched = self.length[state]
            if matched >= width and self.earliest[state] < number:
                out.append(end - width)
        return out


def _word_values(text: bytes) -> np.ndarray:
    data = np.frombuffer(text, dtype=np.uint8)
    return word_hashes(data, *word_spans(data))


def _pieces(text: bytes, places: list[tuple[int, int]]) -> list[bytes]:
    words = text.split()
    return [b" ".join(words[a:b]) for a, b in places]


def _stream(width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def stream(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in whole_runs(small_batches(batches, SHARD_ROWS), "gram"):
            doc, first = shard.column("doc").to_pylist(), shard.column("first").to_numpy()
            pieces = [p.split() for p in shard.column("piece").to_pylist()]
            automaton = SuffixAutomaton()
            for words, number in zip(pieces, doc, strict=True):
                automaton.add(words, number)
            automaton.finish()
            at = [automaton.repeated(words, number, width) for words, number in zip(pieces, doc, strict=True)]
            row = np.repeat(np.arange(len(at)), [len(a) for a in at])
            starts = np.array([s for a in at for s in a], dtype=np.int64)
            yield ranges_of(shard.column("doc").to_numpy()[row], shard.column("tag").to_numpy()[row], first[row] + starts)

    return stream


def remove_repeated_words(docs: DataFrame, width: int = 13, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut out every word of a text covered by ``width`` consecutive words that a text with a smaller id has too.

    Words are runs of characters other than ASCII white space, compared unchanged. Returns
    for each input row ``doc_id``, ``n_words``, ``spans`` (the removed ranges of words:
    ``start`` and ``end``, exclusive) and ``kept``, the remaining words joined by spaces.

    A null text has no words. Rows that repeat an id do not count as earlier than each
    other. Null ids come after all others. Other columns are ignored.
    """
    texts = keyed(docs, id_col, text_col)
    found = repeated_windows(texts, _word_values, width, min(GRAM, width), True, _pieces, _stream(width), CROWD)

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            spans, kept, sizes = [], [], []
            for text, windows in zip(batch.column("text"), batch.column("windows"), strict=True):
                words = text.as_py().split()
                gone = covered(windows.values, width)
                edges = [0, *(e for span in gone for e in span), len(words)]
                spans.append([{"start": a, "end": b} for a, b in gone])
                kept.append(b" ".join(w for a, b in zip(edges[::2], edges[1::2], strict=True) for w in words[a:b]))
                sizes.append(len(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc"), pa.array(sizes, pa.int64()), pa.array(spans, pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))), pa.array(kept, pa.binary())],
                names=["doc", "n_words", "spans", "kept"])

    cut = texts.join(found, ["doc", "tag"], "left").select("doc", "text", "windows").mapInArrow(
        remove, "doc long, n_words long, spans array<struct<start: int, end: int>>, kept binary")
    return cut.select(original_id(docs, id_col).alias("doc_id"), "n_words", "spans", F.col("kept").cast("string").alias("kept"))


def repeated_word_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What is left of every document without the 13-word passages of earlier documents."""
    cut = remove_repeated_words(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return cut.select("doc_id", "n_words", removed.alias("n_removed"), F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
