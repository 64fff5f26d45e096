"""Small test corpora and pure Python reference implementations of shared operator logic.

All texts in these tests are synthetic.
"""

import random
import re
from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

_SYLLABLES = "ba be bi bo bu da de di do du ka ke ki ko ku ma me mi mo mu".split()

# Column names that the operators use internally or in their output.
CONFLICTING_COLUMN_NAMES = """
    document id_hash text_hash key host rule verdict lines line position dropped n_lines n_dropped
    kept_text member component component_id fingerprint repeat score seeds item row word count ids
    start length end offset license directory _run _salt
""".split()


def table(spark: SparkSession, ddl: str, rows: Iterable[tuple]) -> DataFrame:
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows and add all of the conflicting columns."""
    return with_conflicting_columns(table(spark, "doc_id bigint, text string", rows))


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit("clash") for name in CONFLICTING_COLUMN_NAMES})


def find_expensive_operators(df: DataFrame) -> list[str]:
    """Return the plan's Python, Cartesian and nested loop operators, ignoring text in literals."""
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return re.findall(
        r"(?m)^\W*(\w*(?:Python|Pandas|Arrow|Cartesian|NestedLoop)\w*)", plan
    )


def generate_text(seed: int, num_words: int, syllables: list[str] = _SYLLABLES) -> str:
    """Generate text in which each word has one to three random syllables."""
    rng = random.Random(seed)
    word_syllables = (
        rng.choices(syllables, k=rng.randint(1, 3)) for _ in range(num_words)
    )
    return " ".join(map("".join, word_syllables))


EDGE_CASE_DOCUMENTS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\r\n\x0b\x0c "),
    (9004, "Word"),
    (
        9005,
        "ÄRGER İstanbul ΟΔΟΣ 東京 😀\u00a0nbsp\x00nul e\u0301 <|endoftext|> it's 12,5?!",
    ),
    (9006, generate_text(-1, 60_000)),
    (9007, "a row that is repeated whole"),
    (9007, "a row that is repeated whole"),
    (9008, "one text of a repeated id"),
    (9008, "quite another wording under that same number"),
    (None, "a document without any id"),
    (-(2**63), "x" * 5000),
]


def lower_ascii(text: str) -> str:
    return text.translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^ \t-\r]+", lower_ascii(text or ""))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Sort rows with nulls first, matching the order of ``collect_sorted_rows``."""
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def compute_component_ids(
    ids: list[int | None], edges: Iterable[tuple[int, int]]
) -> list[int | None]:
    """Return the smallest id in each node's connected component. Nodes are indices into ``ids``."""
    components = [{node} for node in range(len(ids))]
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            for node in merged:
                components[node] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]
