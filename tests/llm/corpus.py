"""Edge-case texts and helpers for building and reading small corpora."""

from __future__ import annotations

import random
import re

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from mailframe.llm import jobs
from mailframe.sources.scratch import materialize
from tests.support import collect_dicts

# All texts are synthetic, including the corrupted ones.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\n\v\f\r",
    "one",
    "Two words",
    "  leading and trailing  \n",
    "a\xa0b c\x85d\x1ce　    f\xa0  g",
    "NUL\0inside and ﻿ mark �",
    "ΟΔΥΣΣΕΥΣ İstanbul ẞ ǅ é ́x 한국어 日本語のテキスト 😀👍🏽",
    "it's THEY'RE ''s 'sup we'll 1234 ½ ² x</w>y",
    "<|endoftext|>a<|startoftext|> <|ENDOFTEXT|> <s> </s> <unk> <0x41> ▁ ▁▁x",
    "same line\nsame line\r\nsame line\n \n \n\nsame line",
    "a b c a b c a b d # * $ % & | < >",
    "ha " * 3000,
    "a" * 20_001,
    " " * 5000 + "x",
]


def random_prose(rng: random.Random, n_words: int) -> str:
    """Generate sentences of synthetic words with a long-tailed frequency distribution."""
    syllables = ["an", "ble", "ch", "er", "ing", "on", "re", "st", "th", "ti", "é", "ü"]
    words = (
        "".join(rng.choices(syllables, k=rng.choice([1, 1, 2, 3, 4])))
        for _ in range(n_words)
    )
    return "".join(
        word + rng.choice([" "] * 12 + [", ", ". ", ".\n"]) for word in words
    ).strip()


def make_docs_df(
    spark, rows: list[tuple[int | None, str | None]], num_partitions: int = 3
) -> DataFrame:
    """Build a materialized DataFrame of (doc_id, text)."""
    columns = {
        "doc_id": pa.array([row[0] for row in rows], "int64"),
        "text": pa.array([row[1] for row in rows], "string"),
    }
    return materialize(
        spark.createDataFrame(pa.table(columns)).repartition(num_partitions)
    )


def with_conflicting_columns(docs_df: DataFrame) -> DataFrame:
    """Add columns whose names collide with the operators' output and intermediate columns."""
    conflicting_names = """
        ids decoded spans fingerprint component_id kept keep_id score n_words n_tokens n_bytes row identity copy evened
        suspect sender owner block shard length piece rank count host path digest content payload record_type
    """
    return docs_df.selectExpr(
        "*",
        *(f"'extra' AS {name}" for name in conflicting_names.split()),
        "map(1, 2) AS `odd.name`",
    )


def collect_by_doc_id(df: DataFrame) -> dict[int, dict]:
    return {row["doc_id"]: row for row in collect_dicts(df)}


def get_shuffled_columns(df: DataFrame, capsys) -> list[set[str]]:
    """Return the input column names of each shuffle in the DataFrame's physical plan."""
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: (.*)", capsys.readouterr().out
    )
    return [set(re.findall(r"(\w+)#", columns)) for columns in exchange_inputs]


def write_corpus(spark, corpus_dir, **tables: list[dict]) -> str:
    """Write the corpus tables as Parquet. Tables that are not provided are written empty."""
    for name, schema in jobs.SCHEMAS.items():
        arrow_schema = (
            spark.range(0)
            .selectExpr(f"from_json('', '{schema}') AS row")
            .select("row.*")
            .toArrow()
            .schema
        )
        pq.write_table(
            pa.Table.from_pylist(tables.get(name, []), arrow_schema),
            corpus_dir / f"{name}.parquet",
        )
    return str(corpus_dir)


def query_duckdb(corpus_dir: str, query: str) -> list[dict]:
    """Run a DuckDB query over the tables in `corpus_dir` and return the rows as dicts."""
    with duckdb.connect() as connection:
        for name in jobs.SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{corpus_dir}/{name}.parquet'"
            )
        result = connection.sql(query)
        return [dict(zip(result.columns, row)) for row in result.fetchall()]
