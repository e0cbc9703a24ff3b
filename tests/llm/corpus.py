"""Helpers for building small test corpora. All text is synthetic."""

import random
import re
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cabinreel.llm.inputs import SCHEMAS
from tests.support import create_df

EDGE_CASE_TEXTS = (
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "...",
    "one",
    "One TWO\nthree",
    "ÉCOLE école İ ß K\u212a",
    "no\xa0break\u2003wide\x85next\u2028line\x1cfile\x00null",
    "語言模型 \U0001f37f\U0001f37f e\u0301 \ufeffmark",
    "ha " * 70,
)
# Names that collide with the operators' internal columns or need special quoting.
CONFLICTING_COLUMN_NAMES = (
    "key",
    "blob",
    "path",
    "cell",
    "copy",
    "group",
    "position",
    "a.b",
    "back`tick",
)

_SYLLABLES = "an er in on th re ha ou ed ly ti st ing tion ble wh".split()


def generate_text(seed: int, num_words: int = 120) -> str:
    """Generate sentences of random synthetic words from a seed."""
    rng = random.Random(seed)
    separators = [" "] * 12 + [", ", ". ", ".\n"]
    return "".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) + rng.choice(separators)
        for _ in range(num_words)
    ).strip()


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (id, text) or (id, text, language, source) rows."""
    padded_rows = ((*row, "en", "web")[:4] for row in rows)
    return create_df(
        spark, SCHEMAS["documents"], [(*row, len(row[1] or "")) for row in padded_rows]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add all `CONFLICTING_COLUMN_NAMES`, plus a map column, which cannot be hashed or sorted."""
    extra_cols = (F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    return df.select("*", *extra_cols, F.create_map(F.lit(1), F.lit(2)).alias("notes"))


def read_sample_table(data_dir: str, table: str = "documents") -> list[tuple]:
    """Read the first two columns of a sample table as row tuples."""
    columns = pq.read_table(f"{data_dir}/{table}.parquet").columns[:2]
    return list(zip(*(column.to_pylist() for column in columns)))


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def split_normalised_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def uses_python_udf(df: DataFrame) -> bool:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
