"""Helpers for building small test corpora. All texts are synthetic."""

from collections.abc import Callable, Iterable, Sequence
from itertools import combinations
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from creditroll.llm.tables import DOCUMENTS_SCHEMA

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\n ",
    "?!",
    "one",
    "İstanbul'da ǅ straße 🎬 日本語のテキスト。 x\u00a0y\u2003 \u3000z \x00\x1c\x85 end  ",
    "it's  we'll've 'S 12,5%\r\n\r\n\tindented <|endoftext|> e\u0301",
]

_SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo wu za".split()


def generate_text(rng: Random, num_words: int) -> str:
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [dict(zip(arrow_schema.names, row)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, arrow_schema), schema)


def create_documents_df(
    spark: SparkSession, texts: Sequence, ids: Iterable | None = None
) -> DataFrame:
    id_text_pairs = zip(range(len(texts)) if ids is None else ids, texts, strict=True)
    rows = [
        (doc_id, text, "en", "web", len(text or "")) for doc_id, text in id_text_pairs
    ]
    return table(spark, DOCUMENTS_SCHEMA, rows)


def collect_by_doc_id(df: DataFrame, column: str) -> dict:
    return dict(df.select("doc_id", column).collect())


def find_component_representatives(items: Sequence, is_linked: Callable) -> list[int]:
    """Return the lowest index in each item's connected component, comparing all pairs."""
    representatives = list(range(len(items)))
    for a, b in combinations(range(len(items)), 2):
        if representatives[a] != representatives[b] and is_linked(items[a], items[b]):
            low, high = sorted((representatives[a], representatives[b]))
            representatives = [
                low if root == high else root for root in representatives
            ]
    return representatives
