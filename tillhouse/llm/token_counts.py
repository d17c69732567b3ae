"""Count the tokens that a unigram tokenizer makes of a text.

A pre-token (a word with its leading word mark) is cut into the pieces with the highest
total score. The distinct pre-tokens of a batch of texts form a trie: visited in sorted
order, each one keeps the forward scores of the prefix that it shares with the one before
it and adds only those of its own ending. The number of pieces is stored for each pre-token,
so a text's count is a sum of look-ups.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MARK = "▁"
KEPT = 400_000


def read_pieces(path: str) -> dict[str, float]:
    """The pieces of a SentencePiece model with a log-probability for each.

    A vocabulary of merges has only the order of its pieces, most frequent first; by
    Zipf's law the n-th of them has a frequency in proportion to 1 / n.
    """
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=path)
    pieces = [model.id_to_piece(i) for i in range(model.get_piece_size()) if not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i))]
    ranked = sorted(pieces, key=lambda p: -model.get_score(model.piece_to_id(p)))
    total = math.log(sum(1 / n for n in range(1, len(ranked) + 1)))
    return {piece: -math.log(n) - total for n, piece in enumerate(ranked, 1)}


class PieceCounter:
    """Numbers of pieces in the best cut of pre-tokens.

    A character that no piece covers becomes one token for each of its UTF-8 bytes, at a
    score below that of every piece. Of equally good cuts the one with fewer tokens counts.
    """

    def __init__(self, pieces: dict[str, float]) -> None:
        self.pieces = pieces
        self.longest = max(map(len, pieces), default=1)
        self.unknown = min(pieces.values(), default=0.0) - 10.0
        self.counts: dict[str, int] = {}

    def add(self, tokens: set[str]) -> None:
        """Store the counts of new pre-tokens."""
        pieces, longest = self.pieces, self.longest
        path, best = "", [(0.0, 0)]
        for token in sorted(tokens):
            shared = len(os.path.commonprefix((path, token)))
            del best[shared + 1 :]
            for end in range(shared + 1, len(token) + 1):
                size = len(token[end - 1].encode("utf-8", "surrogatepass"))
                score, used = best[end - 1]
                top = (score + size * self.unknown, used - size)
                for start in range(max(0, end - longest), end):
                    value = pieces.get(token[start:end])
                    if value is not None:
                        score, used = best[start]
                        top = max(top, (score + value, used - 1))
                best.append(top)
            path = token
            self.counts[token] = -best[-1][1]

    def count(self, texts: list[str | None]) -> list[int]:
        """The number of tokens of each text; 0 for a null text or one of white space."""
        words = [(t or "").split() for t in texts]
        new = set().union(*words) if words else set()
        if len(self.counts) > KEPT:
            self.counts.clear()
        missing = {MARK + w for w in new} - self.counts.keys()
        self.add(missing)
        known = {w: self.counts[MARK + w] for w in new}
        return [sum(map(known.__getitem__, w)) for w in words]


def count_tokens(docs: DataFrame, pieces: dict[str, float], id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id``, ``n_words`` and ``n_tokens`` of every whole text.

    Words are separated by white space. A null or blank text has no tokens. Every input
    row gives one row; other columns are ignored.
    """
    rows_at_once = 500

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(pieces)
        for whole in batches:
            for first in range(0, whole.num_rows, rows_at_once):
                batch = whole.slice(first, rows_at_once)
                texts = batch.column("text").to_pylist()
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id"), pa.array([len((t or "").split()) for t in texts], pa.int64()), pa.array(counter.count(texts), pa.int64())],
                    names=["doc_id", "n_words", "n_tokens"],
                )

    kind = docs.schema[id_col].dataType.simpleString()
    return docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(count, f"doc_id {kind}, n_words long, n_tokens long")


def unigram_token_counts(spark: SparkSession, sf_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token counts of every document with the 32,000-piece vocabulary in ``tokenizer_dir`` (by default the folder in TOKENIZER_DIR)."""
    pieces = read_pieces(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return count_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), pieces)
