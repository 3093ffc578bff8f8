"""Sharding along a Hilbert curve over several metadata columns.

Each column is quantised to ``2**BITS`` cells by its own quantiles, in the
column's order; texts by the quantiles of their different values.  Rows sorted by the position of their cell on the Hilbert curve
are cut into runs of equal row counts.  Neighbours on the curve are close in
every column, so each shard spans a small range of all of them, and a filter on
any of them can skip most files by their minima and maxima.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidtrail.llm.common import number_array, read_table
from bidtrail.sources.storage import cut_lineage

#: Bits per column; the curve of d columns has 2**(d * BITS) cells, which are kept as one constant array.
BITS = 4
N_SHARDS = 40
ROW_OVERHEAD_BYTES = 16


def hilbert_index(point: Sequence[int], bits: int = BITS) -> int:
    """Position of a cell on the Hilbert curve through ``len(point)`` dimensions.

    Works from the highest bit down: each level reflects or swaps the axes below
    it so that the curve stays connected; a Gray decoding then gives the order.
    """
    x, top = list(point), 1 << (bits - 1)
    q = top
    while q > 1:
        below = q - 1
        for i in range(len(x)):
            if x[i] & q:
                x[0] ^= below
            else:
                swap = (x[0] ^ x[i]) & below
                x[0] ^= swap
                x[i] ^= swap
        q >>= 1
    for i in range(1, len(x)):
        x[i] ^= x[i - 1]
    flip, q = 0, top
    while q > 1:
        if x[-1] & q:
            flip ^= q - 1
        q >>= 1
    x = [v ^ flip for v in x]
    return sum(((v >> b) & 1) << (b * len(x) + len(x) - 1 - i) for b in range(bits) for i, v in enumerate(x))


def _text_cuts(df: DataFrame, name: str, cells: int) -> list[str]:
    """Quantiles of the column's different texts, compared in full: where Spark's own range partitions of them begin."""
    parts = df.select(name).where(F.col(name).isNotNull()).distinct().repartitionByRange(cells, name)
    starts = sorted(r[0] for r in parts.groupBy(F.spark_partition_id()).agg(F.min(name)).select(f"min({name})").collect())
    return [starts[i * len(starts) // cells] for i in range(1, cells)] if len(starts) > cells else starts[1:]


def _cells(df: DataFrame, dimensions: Sequence[str], bits: int) -> list[Column]:
    """The cell of each column, from 0; null is in the first."""
    texts = {name for name, kind in df.dtypes if kind == "string"}
    steps = [i / 2**bits for i in range(1, 2**bits)]
    values = {name: F.coalesce(F.col(name).cast("double"), F.lit(float("-inf"))) for name in dimensions if name not in texts}
    quantiles = df.agg(*(F.percentile_approx(v, steps, 10_000).alias(n) for n, v in values.items())).first() if values else {}
    out = []
    for name in dimensions:
        if name in texts:
            cuts = _text_cuts(df, name, 2**bits)
            cell = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col(name))) if cuts else F.lit(0)
        else:
            cuts = sorted(set(quantiles[name] or ()))
            cell = F.size(F.filter(number_array(cuts, "double"), lambda cut: cut < values[name])) if cuts else F.lit(0)
        out.append(cell)
    return out


def curve_position(df: DataFrame, dimensions: Sequence[str], bits: int = BITS) -> Column:
    """The Hilbert index of each row's cell."""
    curve = number_array([hilbert_index(p, bits) for p in product(range(2**bits), repeat=len(dimensions))], "int")
    flat = F.lit(0)
    for cell in _cells(df, dimensions, bits):
        flat = flat * 2**bits + cell
    return F.element_at(curve, flat + 1)


def hilbert_shards(df: DataFrame, dimensions: Sequence[str], key: str, n_shards: int = N_SHARDS) -> DataFrame:
    """``df`` and ``shard`` (0 to ``n_shards`` - 1) and ``slot``, the row's place in its shard, from 0.

    Shards differ by one row at most.  Rows of one cell are ordered by ``key``;
    ties and nulls there are kept and placed next to each other.  The sorted
    rows are written once to the shared checkpoint folder, so pass only the
    columns that the layout needs.  Columns named ``shard`` or ``slot`` are replaced.
    """
    df = df.drop("shard", "slot")
    ordered = df.withColumn("__at", curve_position(df, dimensions)).orderBy("__at", key).drop("__at")
    # The id has the sorted partition in its upper bits and the row's place there in the lower 33.
    placed = cut_lineage(ordered.withColumn("__id", F.monotonically_increasing_id()))
    part = F.shiftright("__id", 33)
    counts = sorted(placed.groupBy(part.alias("part")).count().collect())
    if not counts:
        return placed.drop("__id").withColumns({"shard": F.lit(0), "slot": F.lit(0).cast("long")})
    sizes = dict(map(tuple, counts))
    before = [0, *accumulate(sizes.get(i, 0) for i in range(max(sizes)))]
    total = sum(sizes.values())
    rank = F.element_at(number_array(before, "long"), part.cast("int") + 1) + F.col("__id").bitwiseAND((1 << 33) - 1)
    small, larger = divmod(total, n_shards)
    # The first shards hold one row more.
    edge = larger * (small + 1)
    in_larger = F.col("__rank") < edge
    late = F.col("__rank") - edge
    shard = F.when(in_larger, F.floor(F.col("__rank") / (small + 1)))
    slot = F.when(in_larger, F.col("__rank") % (small + 1))
    if small:
        shard, slot = shard.otherwise(larger + F.floor(late / small)), slot.otherwise(late % small)
    return placed.withColumn("__rank", rank).withColumns({"shard": shard.cast("int"), "slot": slot.cast("long")}).drop(
        "__rank", "__id")


def write_shards(df: DataFrame, dimensions: Sequence[str], key: str, path: str, n_shards: int = N_SHARDS) -> None:
    """Write whole rows as Parquet into a new folder ``path``, each shard in a folder ``shard=...`` of its own, in order of ``slot``."""
    hilbert_shards(df, dimensions, key, n_shards).sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)


def run_hilbert_shards(spark: SparkSession, root: str) -> DataFrame:
    """Shard and slot of every document, laid out by language, source and length."""
    docs = read_table(spark, root, "documents").select(
        "doc_id", "lang", "source", (F.coalesce(F.octet_length("text"), F.lit(0)) + ROW_OVERHEAD_BYTES).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit(""))).alias("text_crc32"))
    return hilbert_shards(docs, ["lang", "source", "size"], "doc_id").select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
