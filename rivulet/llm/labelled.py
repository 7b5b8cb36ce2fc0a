"""Training rows for document classifiers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: A classifier learns from about this many labelled documents at most.
MAX_ROWS = 20_000


def remainder(id_col: str, parts: int) -> Column:
    """The fold of a document: the CRC-32 of its id, as text, modulo ``parts``."""
    return F.pmod(F.crc32(F.col(id_col).cast("string").cast("binary")), F.lit(parts))


def training_rows(docs: DataFrame, labels: DataFrame, label: str, usable: Column, id_col: str = "doc_id",
                  max_rows: int = MAX_ROWS) -> DataFrame:
    """Texts with their 0/1 label, in one partition: ``(text, label)``.

    ``usable`` says which rows of ``labels`` may be learnt from.  Beyond
    ``max_rows`` of them, a fixed share by the hash of the id is taken, so the
    ids are few enough to broadcast and the texts few enough for one task.
    """
    known = labels.where(usable & F.col(label).isin(0, 1) & F.col(id_col).isNotNull()).select(id_col, F.col(label).alias("label"))
    known = known.dropDuplicates([id_col])
    share = min(1.0, max_rows / max(1, known.count()))
    chosen = known.where(F.pmod(F.xxhash64(id_col), F.lit(1 << 30)) < int(share * (1 << 30)))
    return docs.select(id_col, "text").join(F.broadcast(chosen), id_col).select("text", "label").repartition(1)
