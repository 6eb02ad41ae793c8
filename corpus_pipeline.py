"""Prepare a text corpus for training: filter, deduplicate, mix and pack its documents.

Each stage takes ``(spark, docs, base)`` and returns a DataFrame, which is written as Parquet and
read again as the next stage's ``docs``. All but the last return the columns of ``documents``.
``base`` is the folder with the tables; the first stage learns from ``labels`` there.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridcube.llm.exact_duplicates import drop_exact_duplicates
from gridcube.llm.mixing import order_by_mixture
from gridcube.llm.near_duplicates import drop_near_duplicates
from gridcube.llm.packing import pack_kept_documents
from gridcube.llm.storage import stored, table
from gridcube.llm.toxicity import drop_toxic

STAGES = [
    ("drop toxic documents", drop_toxic),
    ("drop exact copies", drop_exact_duplicates),
    ("keep one of each group of near copies", drop_near_duplicates),
    ("mix sources to target weights", order_by_mixture),
    ("pack into training sequences", pack_kept_documents),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the packed pieces."""
    docs = table(spark, base, "documents")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, base), "corpus")
    return docs
