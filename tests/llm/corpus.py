"""Helpers for building small test corpora. All prose is generated from random syllables."""

import random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import make_df

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string"

SYLLABLES = {
    "aa": "ka lo mi ne su ta ri po va ze du fi".split(),
    "bb": "sch ung ver ber lich heit ein ach ü ß".split(),
    "cc": "жи ло ва ск ий но пр ст ет ко".split(),
}

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "key row data node words spans kept count group value start end doc item text_ n_bytes "
    "fingerprint digest rule capture range score token_ids"
).split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One two",
    "\x00",
    "😀 é́ 中文 x",
    "﻿a\n\na",
]


def generate_prose(seed: int, n_words: int, lang: str = "aa") -> str:
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4)))
        for _ in range(n_words)
    ]
    sentences = [
        " ".join(words[i : i + 12]).capitalize() + "." for i in range(0, n_words, 12)
    ]
    return "".join(sentence + rng.choice("   \n") for sentence in sentences).strip()


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Return `text` with `n_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"x{rng.randrange(3)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("extra")))


def make_documents_df(spark: SparkSession, rows: list) -> DataFrame:
    """Build documents from tuples or texts (index as doc_id), adding CONFLICTING_COLUMNS."""
    rows = [row if isinstance(row, tuple) else (n, row) for n, row in enumerate(rows)]
    return with_conflicting_columns(make_df(spark, DOCUMENT_SCHEMA, rows))


def read_table_rows(data_dir: str, table: str, scale: str = "sf0.01") -> list[dict]:
    return pq.read_table(f"{data_dir}/{scale}/{table}.parquet").to_pylist()
