"""Shared pieces of the training-data operators: staged tables, word patterns, carried columns."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame

from ..sources.tables import work_dir

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"
WORDS = re.compile(WORD)
BYTE_WORDS = re.compile(WORD.encode())


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once as Parquet in a fresh folder shared by the cluster and read it back.

    This cuts the lineage: later stages, and retries after a lost executor, read the table
    instead of repeating the work above it.
    """
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def texts_beside(docs: DataFrame, keep: Sequence[str]) -> tuple[DataFrame, int]:
    """The columns ``keep`` and ``text`` once, wherever it stands, and its position."""
    columns = list(dict.fromkeys([*keep, "text"]))
    return docs.select(*columns), columns.index("text")


def column_types(docs: DataFrame, keep: Sequence[str]) -> list[str]:
    """Name and type of the columns ``keep``, as a schema string has them."""
    return [f"`{f.name}` {f.dataType.simpleString()}" for f in docs.select(*keep).schema]
