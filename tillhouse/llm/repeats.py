"""Find where sequences of a given length repeat, without looking up every position.

A window is ``width`` consecutive units (bytes or words) of one document. In each window one
position is chosen by content alone: the one whose next ``gram`` units have the smallest hash.
Equal windows choose the same position, so it is enough to compare windows around chosen
positions that agree. Neighbouring windows mostly share theirs, which leaves few positions.

Spark sorts these positions by the hash of their gram and then of everything that the
windows around them hold, from the first window to the last:

* a gram that occurs once has no repeated window around it;
* positions that agree in both have the same windows, so all of these repeat;
* positions that agree in the gram alone are open: some of their windows may be equal. One
  position for each distinct surrounding goes to the next round with its text.

Copies within a slice of documents are told apart before the shuffle, so that a passage
found in very many documents sends one position for each slice.

A frequent phrase can be open in very many places, each with other text around it. Too many to
compare in one task, these are cut out where the texts are read, so that no whole text moves for
them. They are first reduced to places that also agree with another one in what comes right
before or right after the gram: two equal windows have at least half of what they hold besides
the gram on the same side of it. The windows of the places left are hashed one by one. Spark
reduces these hashes to a count and the smallest id before it moves them.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.hashing import Rolling, mixed, window_minima
from tillhouse.llm.rows import settled

SEGMENT = 1 << 20
SLICE_BYTES = 8 << 20
#: Bytes of pieces sent on in one batch.
PIECE_BYTES = 1 << 20
POSITION = "gram long, around long, doc long, tag int, first int, last int, n int"
PIECE = "gram long, doc long, tag int, first int, piece binary"
#: Null ids come last.
NO_ID = (1 << 63) - 1

Table = dict[str, np.ndarray]
#: Turns a text into its units and into their 64-bit values.
Units = Callable[[bytes], np.ndarray]
#: For each text of a batch, the grams of its places and the first and last windows around them.
Places = Callable[[pa.RecordBatch], Iterator[tuple[list[int], list[int], list[int]]]]


def key_of(id_col: str, text_col: str) -> list[Column]:
    """``doc``, an id, and ``tag``, a hash that tells apart texts with the same id."""
    return [F.coalesce(F.col(id_col).cast("long"), F.lit(NO_ID)).alias("doc"), F.hash(F.coalesce(F.col(text_col).cast("binary"), F.lit(b""))).alias("tag")]


def keyed(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """``doc``, ``tag`` and ``text``, the text's bytes; a null text is empty."""
    return docs.select(*key_of(id_col, text_col), F.coalesce(F.col(text_col).cast("binary"), F.lit(b"")).alias("text"))


def _positions(values: np.ndarray, width: int, gram: int) -> Iterator[Table]:
    """The chosen positions of one document, each with the first and last window around it."""
    for start in range(0, len(values) - width + 1, SEGMENT):
        part = Rolling(values[start : start + SEGMENT + width - 1])
        grams = part.windows(gram)
        chosen = window_minima(grams, width - gram + 1)
        first = np.flatnonzero(np.diff(chosen, prepend=-1))
        last = np.append(first[1:], len(chosen)) - 1
        yield {"gram": grams[chosen[first]].view(np.int64), "around": part.spans(first, last + width).view(np.int64), "first": first + start, "last": last + start}


def _sorted(t: Table, *by: str) -> Table:
    order = np.lexsort([t[k] for k in reversed(by)])
    return {k: v[order] for k, v in t.items()}


def _changes(*columns: np.ndarray) -> np.ndarray:
    """True for each row that differs from the one before it."""
    out = np.ones(len(columns[0]), dtype=bool)
    out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _merged(t: Table) -> Table:
    """Join ranges of windows that touch, document by document."""
    t = _sorted(t, "doc", "tag", "first")
    new = _changes(t["doc"], t["tag"])
    new[1:] |= t["first"][1:] > t["last"][:-1] + 1
    starts = np.flatnonzero(new)
    return {k: np.maximum.reduceat(v, starts) if k == "last" else v[starts] for k, v in t.items()} if len(starts) else t


def _known_copies(t: Table, earlier: bool) -> tuple[Table, Table]:
    """Positions that must be compared further, and ranges of windows that are surely repeated."""
    t = _sorted(t, "gram", "around", "doc", "first")
    new = _changes(t["gram"], t["around"])
    starts = np.flatnonzero(new)
    which = np.cumsum(new) - 1
    copy = t["doc"] > t["doc"][starts][which] if earlier else ~new
    if not earlier and len(starts):
        t["n"] = np.minimum(np.add.reduceat(t["n"], starts), 2)[which]
    return {k: v[~copy] for k, v in t.items()}, {k: v[copy] for k, v in t.items()}


def _batch(t: Table, schema: str) -> pa.RecordBatch:
    types = {"long": pa.int64(), "int": pa.int32()}
    names = [c.split() for c in schema.split(", ")]
    return pa.RecordBatch.from_arrays([pa.array(t[n].astype(types[k].to_pandas_dtype(), copy=False)) for n, k in names], names=[n for n, _ in names])


def _scan(units: Units, width: int, gram: int, earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def flush(found: list[Table]) -> pa.RecordBatch:
        t = {k: np.concatenate([f[k] for f in found]) for k in found[0]}
        more, copies = _known_copies(t, earlier)
        copies = _merged(copies)
        # Settled ranges travel under a hash of their own, so that they spread evenly.
        copies["gram"] = mixed(mixed(copies["doc"].view(np.uint64)) + copies["first"].astype(np.uint64)).view(np.int64)
        copies["n"] = np.zeros(len(copies["n"]), dtype=np.int64)
        return _batch({k: np.concatenate([more[k], copies[k]]) for k in more}, POSITION)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, size = [], 0
        for batch in batches:
            for doc, tag, text in zip(*(batch.column(c) for c in ("doc", "tag", "text")), strict=True):
                raw = text.as_py()
                for t in _positions(units(raw), width, gram):
                    n = len(t["gram"])
                    found.append(t | {"doc": np.full(n, doc.as_py()), "tag": np.full(n, tag.as_py()), "n": np.ones(n, dtype=np.int64)})
                size += len(raw)
                if size > SLICE_BYTES and found:
                    yield flush(found)
                    found, size = [], 0
        if found:
            yield flush(found)

    return scan


def whole_runs(batches: Iterator[pa.RecordBatch], key: str, least: int = 1) -> Iterator[pa.Table]:
    """Tables of at least ``least`` rows from sorted batches, never parting rows with the same key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        keys = batch.column(key).to_numpy()
        ends = np.flatnonzero(keys != keys[-1])
        starts_inside = len(ends) > 0 or (len(held) > 1 and held[-2].column(key)[-1].as_py() != keys[-1])
        if starts_inside and sum(b.num_rows for b in held) >= least:
            cut = int(ends[-1]) + 1 if len(ends) else 0
            ready = [*held[:-1], batch.slice(0, cut)]
            held = [batch.slice(cut)]
            yield pa.Table.from_batches(ready)
    if held:
        yield pa.Table.from_batches(held)


def _compare(earlier: bool) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_runs(batches, "gram"):
            t = _sorted({c: table.column(c).to_numpy() for c in table.column_names}, "gram", "around", "doc", "first")
            new_gram = _changes(t["gram"])
            new = new_gram | _changes(t["around"])
            starts = np.flatnonzero(new)
            which = np.cumsum(new) - 1
            kinds = np.add.reduceat(new, np.flatnonzero(new_gram), dtype=np.int64)[np.cumsum(new_gram) - 1]
            if earlier:
                first = t["doc"] == t["doc"][starts][which]
                copy = ~first
            else:
                first = new
                copy = np.add.reduceat(t["n"], starts, dtype=np.int64)[which] > 1
            copy |= t["n"] == 0
            is_open = first & (kinds > 1) & (t["n"] > 0)
            rows = [{k: v[at] for k, v in t.items()} | {"open": np.full(at.sum(), o)} for at, o in ((copy, 0), (is_open, 1))]
            # Only open places are looked up by their gram again.
            rows[0]["gram"] = np.zeros_like(rows[0]["gram"])
            yield _batch({k: np.concatenate([r[k] for r in rows]) for k in rows[0]}, "gram long, doc long, tag int, first int, last int, open int")

    return compare


def _listed(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[int], list[int]]]:
    """The places that come with each text."""
    return (tuple(places.values.field(c).to_pylist() for c in ("gram", "first", "last")) for places in batch.column("places"))


def _around(wanted: np.ndarray, units: Units, width: int, gram: int) -> Places:
    """The places of each text that have one of the wanted grams, which are sorted."""
    def places(batch: pa.RecordBatch) -> Iterator[tuple[list[int], list[int], list[int]]]:
        for text in batch.column("text"):
            found = [], [], []
            for t in _positions(units(text.as_py()), width, gram):
                at = wanted[np.searchsorted(wanted[:-1], t["gram"])] == t["gram"]
                for column, name in zip(found, ("gram", "first", "last"), strict=True):
                    column += t[name][at].tolist()
            yield found

    return places


def _cut(piece: Callable[[bytes, list[tuple[int, int]]], list[bytes]], width: int, places: Places) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut places out of their texts."""
    def flush(rows: list[tuple]) -> pa.RecordBatch:
        kinds = {"gram": pa.int64(), "doc": pa.int64(), "tag": pa.int32(), "first": pa.int32(), "piece": pa.binary()}
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds.values(), strict=True)], names=list(kinds))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for batch in batches:
            for doc, tag, text, (grams, first, last) in zip(*(batch.column(c) for c in ("doc", "tag", "text")), places(batch), strict=True):
                if not grams:
                    continue
                pieces = piece(text.as_py(), [(a, b + width) for a, b in zip(first, last, strict=True)])
                rows += zip(grams, repeat(doc.as_py()), repeat(tag.as_py()), first, pieces)
                size += sum(map(len, pieces))
                if size > PIECE_BYTES:
                    yield flush(rows)
                    rows, size = [], 0
        if rows:
            yield flush(rows)

    return cut


def small_batches(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of at most ``rows``."""
    return (b.slice(i, rows) for b in batches for i in range(0, b.num_rows, rows))


def _sides(units: Units, width: int, gram: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Hashes of a piece's gram with what comes right before it, and with what comes right after it."""
    reach = -(-(width - gram) // 2)

    def sides(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1_000):
            row, side = [], []
            for i, (value, piece) in enumerate(zip(batch.column("gram").to_pylist(), batch.column("piece"), strict=True)):
                part = Rolling(units(piece.as_py()))
                # Of equal grams in a window the leftmost is chosen, so it is the first one of the piece.
                at = int(np.argmax(part.windows(gram).view(np.int64) == value))
                start = np.array([at - reach, at])
                start = start[(start >= 0) & (start + reach + gram < len(part.sums))]
                row += [i] * len(start)
                side.append(part.spans(start, start + reach + gram))
            at = np.array(row, dtype=np.int64)
            yield _batch({c: batch.column(c).to_numpy()[at] for c in ("doc", "tag", "first")} | {"side": np.concatenate(side).view(np.int64)}, "doc long, tag int, first int, side long")

    return sides


def alike_pieces(pieces: DataFrame, units: Units, width: int, gram: int) -> DataFrame:
    """The pieces that may share a window with another one: they agree in the gram and in half a window's rest on one side of it."""
    sides = settled(pieces.mapInArrow(_sides(units, width, gram), "doc long, tag int, first int, side long"))
    shared = sides.groupBy("side").agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    return pieces.join(sides.join(shared, "side", "left_semi").drop("side"), ["doc", "tag", "first"], "left_semi")


def _hashed(units: Units, width: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, 1_000):
            windows = [Rolling(units(piece.as_py())).windows(width) for piece in batch.column("piece")]
            row = np.repeat(np.arange(len(windows)), [len(w) for w in windows])
            at = np.concatenate([np.arange(len(w)) for w in windows]) + batch.column("first").to_numpy()[row]
            yield _batch({"window": np.concatenate(windows).view(np.int64), "at": at} | {c: batch.column(c).to_numpy()[row] for c in ("doc", "tag")}, "window long, doc long, tag int, at int")

    return hashed


def _crowded_windows(pieces: DataFrame, units: Units, width: int, gram: int, earlier: bool) -> DataFrame:
    """Repeated windows among pieces that are too many to compare: ``doc``, ``tag``, ``first``, ``last``."""
    windows = settled(alike_pieces(pieces, units, width, gram).mapInArrow(_hashed(units, width), "window long, doc long, tag int, at int"))
    seen = settled(windows.groupBy("window").agg(F.min("doc").alias("earliest"), F.count(F.lit(1)).alias("n")).filter("n > 1"))
    again = windows.join(seen, "window").filter("doc > earliest" if earlier else "n > 1")
    return again.select("doc", "tag", F.col("at").alias("first"), F.col("at").alias("last"))


def repeated_windows(
    texts: DataFrame, units: Units, width: int, gram: int, earlier: bool,
    piece: Callable[[bytes, list[tuple[int, int]]], list[bytes]], resolve: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    crowd: int,
) -> DataFrame:
    """All repeated windows of ``keyed`` texts: ``doc``, ``tag`` and ``windows``, ranges of window starts.

    With ``earlier``, a window counts only if it also starts in a document with a smaller
    id, otherwise if it also starts anywhere else. ``piece`` cuts ranges of units out of a
    text. ``resolve`` compares such pieces (``gram``, ``doc``, ``tag``, ``first``,
    ``piece``), sorted by gram, and returns ranges (``doc``, ``tag``, ``first``, ``last``). At
    most ``crowd`` pieces of one gram meet there; the windows of more frequent ones are hashed.
    """
    positions = texts.mapInArrow(_scan(units, width, gram, earlier), POSITION)
    compared = settled(positions.repartition("gram").sortWithinPartitions("gram").mapInArrow(
        _compare(earlier), "gram long, doc long, tag int, first int, last int, open int"))

    opened = compared.filter("open = 1")
    crowded = settled(opened.groupBy("gram").count().filter(F.col("count") > crowd).select("gram"))
    few = opened
    every = compared.filter("open = 0").select("doc", "tag", "first", "last")
    if not crowded.isEmpty():
        few = opened.join(crowded, "gram", "left_anti")
        # Each of these grams has more than ``crowd`` open places, so there are few of them.
        wanted = np.sort(crowded.toArrow()["gram"].to_numpy())
        many = texts.mapInArrow(_cut(piece, width, _around(wanted, units, width, gram)), PIECE)
        places = opened.join(crowded, "gram", "left_semi").select("doc", "tag", "first")
        every = every.union(_crowded_windows(settled(many.join(places, ["doc", "tag", "first"], "left_semi")), units, width, gram, earlier))
    # The same texts, dealt by the same columns, are joined to what is found: Spark moves them once for both.
    places = few.groupBy("doc", "tag").agg(F.collect_list(F.struct("gram", "first", "last")).alias("places"))
    pieces = texts.join(places, ["doc", "tag"]).mapInArrow(_cut(piece, width, _listed), PIECE)
    found = pieces.repartition("gram").sortWithinPartitions("gram").mapInArrow(resolve, "doc long, tag int, first int, last int")
    every = every.union(found)
    return every.groupBy("doc", "tag").agg(F.collect_list(F.struct("first", "last")).alias("windows"))


def covered(windows: pa.StructArray | None, width: int) -> list[tuple[int, int]]:
    """Maximal ranges of units, ends exclusive, that lie in at least one of the given windows."""
    if windows is None or not len(windows):
        return []
    first, last = (windows.field(c).to_numpy() for c in ("first", "last"))
    order = np.argsort(first)
    first, end = first[order], np.maximum.accumulate(last[order] + width)
    new = np.append(True, first[1:] > end[:-1])
    starts = np.flatnonzero(new)
    return list(zip(first[starts].tolist(), end[np.append(starts[1:], len(first)) - 1].tolist(), strict=True))


def ranges_of(doc: np.ndarray, tag: np.ndarray, at: np.ndarray) -> pa.RecordBatch:
    """Single windows as ranges (``doc``, ``tag``, ``first``, ``last``)."""
    return _batch(_merged({"doc": doc, "tag": tag, "first": at, "last": at}), "doc long, tag int, first int, last int")


def original_id(docs: DataFrame, id_col: str) -> Column:
    """The id that ``keyed`` replaced, in its own type."""
    return F.when(F.col("doc") != NO_ID, F.col("doc")).cast(docs.schema[id_col].dataType)
