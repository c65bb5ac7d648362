"""Bounded samples of labelled rows for fitting small models on the driver."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_LABELS = 256


def fold_of(key: str):
    """Fold 0 to 3 of a row, from the CRC-32 of its key as text."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % 4


def bounded_sample(rows: DataFrame, key: str, label: str, per_label: int) -> DataFrame:
    """About `per_label` rows of each label, chosen by a hash of the key.

    The same rows are chosen on every run. Labels beyond the MAX_LABELS most
    frequent ones are left out, so the sample has a fixed largest size. Rows
    with a null label never take part.
    """
    rows = rows.filter(F.col(label).isNotNull())
    counts = rows.groupBy(label).count().orderBy(F.desc("count"), label).limit(MAX_LABELS).collect()
    if not counts:
        return rows.limit(0)
    share = F.create_map(*[F.lit(x) for row in counts for x in (row[label], min(1.0, per_label / row["count"]))])
    place = F.pmod(F.xxhash64(F.lit("sample"), F.col(key).cast("string")), F.lit(1 << 30)) / float(1 << 30)
    return rows.filter(place < F.coalesce(share[F.col(label)], F.lit(0.0)))
