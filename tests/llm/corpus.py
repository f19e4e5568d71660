"""Small test corpora and a reference tokenizer. All texts are synthetic."""

import re
from collections.abc import Iterable, Sequence
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from revlake.definitions import Definitions

# Names that the operators use for output and intermediate columns.
CLASHING_COLUMNS = (
    "row row_hash key weight found size target copies shard position score words tokens count tree set_key is_first "
    "_size _order _slot _place _identity _measured _doc_id _row_hash _key_hash _salt a.b"
).split()


def generate_text(rng: Random, num_words: int, vocabulary: int = 5000) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}x" for _ in range(num_words))


def apply_random_edits(rng: Random, text: str, num_edits: int) -> str:
    words = text.split(" ")
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = generate_text(rng, 1)
    return " ".join(words)


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", (text or "").encode().lower().decode())


def documents(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from (doc_id, text, lang, source) rows. The last two fields are optional."""
    schema = pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )


def with_clashing_columns(docs: DataFrame) -> DataFrame:
    return docs.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit("mine")))


def make_edge_case_rows() -> list[tuple]:
    """Return rows covering nulls in every column, empty and very long texts, duplicates, and an id with two texts."""
    rng = Random(1)
    duplicate_text = generate_text(rng, 40)
    return [
        (1, None, "en", "a"),
        (2, "", None, "a"),
        (3, " \t\n\x0b", "en", None),
        (4, "One", "en", "b"),
        (5, "ÉA\xa0b 🙂 \x00", "fr", "é"),
        (6, duplicate_text, "en", "b"),
        (6, duplicate_text, "en", "b"),
        (6, generate_text(rng, 30), "en", "B"),
        (None, generate_text(rng, 20), None, None),
        (None, None, None, None),
        (-7, generate_text(rng, 60_000), "en", ""),
    ]


def run_reference_sql(query_name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.read_parquet(f"{data_dir}/{table}.parquet").create_view(table)
        return connection.sql(Definitions()[query_name]).to_arrow_table()
