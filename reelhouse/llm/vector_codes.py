"""Short codes for vectors: every part of a vector becomes the number of its nearest codebook entry.

The codebooks are learned by alternating two steps over all vectors: assign
every part to its nearest entry, then move every entry to the mean of its parts.
Most assignments do not change, and bounds tell which parts need a new look.

Entries near each other form a group. When a part is compared with a group, the
distance to the group's nearest entry is kept with the number of the round. In
a later round no entry of the group can be nearer than that distance less the
way that the entries have moved since. All earlier codebooks are kept, so that
way is the straight line between the entry then and now: the norm of the sum of
its moves, never more than the sum of their norms. Only groups whose bound does
not exceed the distance to the part's own group are compared again, exactly.

All components are whole numbers, so sums, means and distances are exact and do
not depend on how Spark deals out the rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reelhouse.llm.common import saved
from reelhouse.session import ship_package

# Whole-number components up to this size have squared distances that doubles hold exactly.
LARGEST_COMPONENT = 2 ** 22
# Vectors that a task compares at a time.
BATCH = 4_096

STATE = "id long, label string, vector array<bigint>, codes binary, bounds binary, stamps binary"


@dataclass
class Codebooks:
    """The entries of every part position after each round, and which entries form a group.

    ``history[r]`` has the shape (parts, entries, width); ``groups`` (parts, entries).
    """

    history: list[np.ndarray]
    groups: np.ndarray
    _moved: dict[int, np.ndarray] = field(default_factory=dict)

    @classmethod
    def start(cls, vectors: np.ndarray, parts: int) -> Codebooks:
        """Codebooks that hold the parts of the given vectors."""
        entries = np.stack(np.split(vectors, parts, axis=1))
        n_groups = int(np.ceil(np.sqrt(entries.shape[1])))
        groups = np.stack([_squared_distances(own, own[:n_groups]).argmin(axis=1) for own in entries])
        return cls([entries], groups)

    @property
    def entries(self) -> np.ndarray:
        return self.history[-1]

    def moved(self, position: int) -> np.ndarray:
        """(round, group): the longest straight way of a group's entries from their place in that round to now."""
        if position not in self._moved:
            ways = np.stack([np.sqrt(((self.entries[position] - then[position]) ** 2).sum(axis=1)) for then in self.history])
            own = self.groups[position]
            self._moved[position] = np.stack([ways[:, own == g].max(axis=1, initial=0) for g in range(own.max() + 1)], axis=1)
        return self._moved[position]

    def next_round(self, sums: dict[tuple[int, int], tuple[int, list[int]]]) -> Codebooks:
        """Every entry at the mean of its parts, rounded down; an entry without parts stays."""
        entries = self.entries.copy()
        for (position, entry), (count, total) in sums.items():
            entries[position, entry] = [value // count for value in total]
        return Codebooks([*self.history, entries], self.groups)

    def sha256(self) -> str:
        """Digest of all components in decimal notation, by part position, entry and component."""
        return hashlib.sha256(",".join(str(int(x)) for x in self.entries.ravel()).encode()).hexdigest()


def _squared_distances(parts: np.ndarray, entries: np.ndarray) -> np.ndarray:
    return (parts ** 2).sum(axis=1)[:, None] - 2 * (parts @ entries.T) + (entries ** 2).sum(axis=1)[None]


def nearest_entries(parts: np.ndarray, books: Codebooks, position: int, codes: np.ndarray | None = None,
                    bounds: np.ndarray | None = None, stamps: np.ndarray | None = None) -> tuple[np.ndarray, ...]:
    """The nearest entry of each part (the lower number if equally near), its squared distance, new bounds and stamps.

    ``codes``, ``bounds`` and ``stamps`` are those of the last round; without them every entry is compared.
    """
    entries, groups = books.entries[position], books.groups[position]
    n_groups, now = groups.max() + 1, len(books.history) - 1
    best = np.full(len(parts), np.inf)
    nearest = np.full(len(parts), len(entries))
    if codes is None:
        bounds = np.zeros((len(parts), n_groups), np.float16)
        stamps = np.zeros((len(parts), n_groups), np.uint8)
        own = np.full(len(parts), -1)
    else:
        bounds, stamps, own = bounds.copy(), stamps.copy(), groups[codes]
        lowest = bounds.astype(np.float64) - books.moved(position)[stamps, np.arange(n_groups)]

    def compare(rows: np.ndarray, group: int) -> None:
        members = np.flatnonzero(groups == group)
        if not len(rows) or not len(members):
            return
        squares = _squared_distances(parts[rows], entries[members])
        least = squares.argmin(axis=1)
        square, entry = squares[np.arange(len(rows)), least], members[least]
        better = (square < best[rows]) | ((square == best[rows]) & (entry < nearest[rows]))
        best[rows[better]], nearest[rows[better]] = square[better], entry[better]
        # Half precision is enough for a bound if it is rounded down.
        bounds[rows, group] = np.nextafter(np.minimum(np.sqrt(square), 65_000).astype(np.float16), np.float16(-1))
        stamps[rows, group] = now

    for group in range(n_groups):
        compare(np.flatnonzero(own == group), group)
    for group in range(n_groups):
        open_rows = own != group
        if codes is not None:
            # The small margin covers the rounding of the square roots.
            open_rows &= lowest[:, group] <= np.sqrt(best) * (1 + 1e-9) + 1e-6
        compare(np.flatnonzero(open_rows), group)
    return nearest.astype(np.uint8), best.astype(np.int64), bounds, stamps


def whole_components(vector: Column, scale: int) -> Column:
    """Every component times ``scale``, rounded down."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * scale))


def _matrix(column: pa.ChunkedArray | pa.Array, rows: int, width: int) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    if len(flat) != rows * width or not np.array_equal(np.diff(column.offsets.to_numpy()), np.full(rows, width)):
        raise ValueError(f"all vectors must have {width} components")
    if np.abs(flat).max(initial=0) > LARGEST_COMPONENT:
        raise ValueError(f"components beyond {LARGEST_COMPONENT} after scaling cannot be compared exactly")
    return flat.reshape(rows, width)


def _packed(values: np.ndarray) -> pa.Array:
    """One binary value per row."""
    return pa.array([row.tobytes() for row in values.reshape(len(values), -1)], pa.binary())


def _unpacked(column: pa.Array, kind: type, shape: tuple[int, ...]) -> np.ndarray:
    return np.frombuffer(b"".join(column.to_pylist()), kind).reshape(len(column), *shape)


def _assigner(books: Codebooks, last: bool):
    """Assigns the vectors of a task to the newest codebooks; ``last`` returns distances instead of bounds."""
    parts, _, width = books.entries.shape

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, whole.num_rows, BATCH):
                batch = whole.slice(at, BATCH)
                rows = batch.num_rows
                vectors = _matrix(batch.column("vector"), rows, parts * width)
                known = "codes" in batch.schema.names
                if known:
                    codes = _unpacked(batch.column("codes"), np.uint8, (parts,))
                    bounds = _unpacked(batch.column("bounds"), np.float16, (parts, -1))
                    stamps = _unpacked(batch.column("stamps"), np.uint8, (parts, -1))
                found = []
                for p, own in enumerate(np.split(vectors, parts, axis=1)):
                    n = books.groups[p].max() + 1
                    before = (codes[:, p], bounds[:, p, :n], stamps[:, p, :n]) if known else ()
                    found.append(nearest_entries(own, books, p, *before))
                code = np.stack([f[0] for f in found], axis=1)
                if last:
                    errors = pa.array(sum(f[1] for f in found), pa.int64())
                    names = pa.array([row.tobytes().hex() for row in code], pa.string())
                    yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("label"), names, errors],
                                                     ["id", "label", "code", "error"])
                else:
                    most = books.groups.max() + 1
                    wide = [[np.pad(f[k], ((0, 0), (0, most - f[k].shape[1]))) for f in found] for k in (2, 3)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("id"), batch.column("label"), batch.column("vector"), _packed(code),
                         *[_packed(np.stack(w, axis=1)) for w in wide]],
                        ["id", "label", "vector", "codes", "bounds", "stamps"])
    return assign


def _part_sums(parts: int, entries: int, width: int):
    """Count and sum of the parts that each entry has in a task."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(parts * entries, np.int64)
        sums = np.zeros((parts * entries, width), np.int64)
        for batch in batches:
            vectors = _matrix(batch.column("vector"), batch.num_rows, parts * width).reshape(-1, parts, width)
            codes = _unpacked(batch.column("codes"), np.uint8, (parts,)) + np.arange(parts) * entries
            counts += np.bincount(codes.ravel(), minlength=parts * entries)
            cells = codes[:, :, None] * width + np.arange(width)
            sums += np.bincount(cells.ravel(), vectors.ravel(), parts * entries * width).astype(np.int64).reshape(-1, width)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used, pa.int64()), pa.array(counts[used], pa.int64()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
            ["cell", "count", "total"])
    return add


def _entry_sums(state: DataFrame, books: Codebooks) -> dict[tuple[int, int], tuple[int, list[int]]]:
    """Count and sum of all parts of every entry; a few numbers per entry reach the Spark driver."""
    parts, entries, width = books.entries.shape
    by_task = state.select("vector", "codes").mapInArrow(_part_sums(parts, entries, width),
                                                         "cell long, count long, total array<bigint>")
    totals = by_task.groupBy("cell").agg(F.sum("count").alias("count"),
                                         F.array(*[F.sum(F.col("total")[i]) for i in range(width)]).alias("total"))
    return {divmod(r["cell"], entries): (r["count"], r["total"]) for r in totals.collect()}


def compress_vectors(spark: SparkSession, vectors: DataFrame, *, id_col: str = "vec_id", vector_col: str = "embedding",
                     label_col: str = "label", parts: int = 4, entries: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, Codebooks | None]:
    """Codes of all vectors (id, label, ``code``, ``error``) and the codebooks that they refer to.

    Components are multiplied by ``scale`` and rounded down. The codebooks start
    from the ``entries`` vectors with the smallest ids, at most 256. ``code`` has
    two hexadecimal digits per part; ``error`` is the squared distance between
    the vector and its entries. Rows whose vector is null or has a null or
    non-finite component are left out. Rows that repeat an id are coded one by
    one; an empty table has no codebooks. Vectors of different lengths, a length
    that ``parts`` does not divide, and components over ``LARGEST_COMPONENT``
    after scaling are errors. Other columns are ignored.
    """
    if not 0 < entries <= 256:
        raise ValueError("a code has one byte, which numbers 256 entries at most")
    ship_package(spark)
    finite = F.forall(vector_col, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    state = vectors.where(F.col(vector_col).isNotNull() & finite).select(
        F.col(id_col).alias("id"), F.col(label_col).cast("string").alias("label"),
        whole_components(F.col(vector_col), scale).alias("vector"))
    first = [r["vector"] for r in state.orderBy(F.col("id").asc_nulls_last(), "vector").limit(entries).collect()]
    if not first:
        return state.select("id", "label", F.lit("").alias("code"), F.lit(0).cast("long").alias("error")), None
    if len({len(v) for v in first}) > 1 or not first[0] or len(first[0]) % parts:
        raise ValueError(f"vectors must have one length, which {parts} divides")
    books = Codebooks.start(np.array(first, np.float64), parts)
    for _ in range(rounds):
        state = saved(spark, state.mapInArrow(_assigner(books, last=False), STATE), "vector-codes")
        books = books.next_round(_entry_sums(state, books))
    return saved(spark, state.mapInArrow(_assigner(books, last=True), "id long, label string, code string, error long"),
                 "vector-codes"), books


def code_report(spark: SparkSession, codes: DataFrame, books: Codebooks | None, *, id_col: str = "vec_id") -> DataFrame:
    """Per vector: its code and error, the error summed over its label (nulls together), and the codebooks' digest.

    The sums are written first, so that Spark knows their size when it plans
    the join: a few labels are sent to every task, and no label gathers its vectors.
    """
    by_label = saved(spark, codes.groupBy("label").agg(F.sum("error").alias("label_error")), "label-errors")
    same = codes["label"].eqNullSafe(by_label["label"])
    return codes.join(by_label, same).select(
        F.col("id").alias(id_col), "code", "error", "label_error",
        F.lit(books.sha256() if books else "").alias("codebooks_sha256"))
