"""Small test corpora for the text operators. All texts defined here are synthetic."""

from __future__ import annotations

import random
import re
from collections.abc import Iterable

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfrank.operators.frames import create_local_df
from tests.support import get_data_dir

_SYLLABLES = "ba be ki lo mu na ne ri so ta ve zu".split()
_COMMON_WORDS = "the of and to in is".split()

# Column names that the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "_key",
    "_result",
    "_found",
    "_spans",
    "_copy",
    "_digest",
    "key",
    "row",
    "value",
    "a.b",
)


def generate_prose(num_words: int, seed: int) -> str:
    """Generate sentences that mix common words with random, mostly rare ones."""
    rng = random.Random(seed)

    def sample_word() -> str:
        rare_word = "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        return rng.choice(_COMMON_WORDS) if rng.random() < 0.3 else rare_word

    return " ".join(sample_word() + "." * (i % 9 == 8) for i in range(num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


EDGE_CASE_ROWS = [
    (-5, None),
    (1001, ""),
    (1002, " \t\n "),
    (1003, "x"),
    (1004, "Ünï ǅ 中文 😀 \x00  nbsp ▁mark ﻿mark\r\nend  "),
    (1005, generate_prose(60, 1005)),
    (1005, generate_prose(60, 1005)),
    (1005, generate_prose(30, 1006)),
    (None, generate_prose(40, 1007)),
    (2**62, "a" * 3000),
]


def documents(
    spark: SparkSession, rows: Iterable[tuple], num_partitions: int = 3
) -> DataFrame:
    """Build a documents DataFrame from (doc_id, text) rows.

    The other document columns are null. Each name in `CONFLICTING_COLUMN_NAMES` is added as an
    extra column whose value is its own name.
    """
    docs = create_local_df(spark, rows, "doc_id bigint, text string").repartition(
        num_partitions
    )
    null_column_types = {"lang": "string", "source": "string", "n_chars": "bigint"}
    return docs.select(
        "*",
        *(
            F.lit(None).cast(dtype).alias(name)
            for name, dtype in null_column_types.items()
        ),
        *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES),
    )


def keeps_extras(row) -> bool:
    return all(row[name] == name for name in CONFLICTING_COLUMN_NAMES)


def load_sample_rows(
    table_name: str, *columns: str, size: str = "sf0.001"
) -> list[tuple]:
    """Read the given columns of a sample data table as a list of row tuples."""
    table = pq.read_table(
        f"{get_data_dir(size)}/{table_name}.parquet", columns=list(columns)
    )
    return list(zip(*table.to_pydict().values(), strict=True))
