"""Helpers for building small test corpora. All texts are synthetic."""

import random
import re
import string

import pyarrow as pa
from pyspark.sql import functions as F

DOCUMENT_SCHEMA = pa.schema(
    {"doc_id": "int64", "text": "string", "lang": "string", "source": "string"}
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Two  WORDS",
    "\0 nul\0byte \x1c\x1f \x85     　 spaces",
    "Café café ́ İstanbul ΟΔΟΣ ǅ ß ﬁ",
    "日本語のテキスト 😀👩‍👩‍👧 ١٢٣ ½ Ⅷ",
    "it's I'LL we've 'd o'clock a.'s x!'t 3.14 1,000",
    "a<|endoftext|>b <|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext| x.<|endoftext|>.",
    "line\nline\r\nline\n\n \n \nline",
    "x" * 20_000,
    "ha " * 3_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "row counts stratum text_hash digest salt _salt winner size count set keys label group "
    "full cut rest col spans ids host path day entry docs listed a.b"
).split()

_ASCII_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text):
    return (text or "").translate(_ASCII_LOWER)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def random_words(num_words, seed):
    rng = random.Random(seed)
    letters = "abcdefghiklmnoprstu"
    return [
        "".join(rng.choices(letters, k=rng.randint(3, 7))) for _ in range(num_words)
    ]


def random_text(num_words, seed):
    return " ".join(random_words(num_words, seed))


def make_documents_df(spark, rows):
    """Build a DataFrame of up to three partitions from tuples. Omitted trailing columns are null."""
    table = pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, row)) for row in rows], DOCUMENT_SCHEMA
    )
    return spark.createDataFrame(table).coalesce(3)


def with_conflicting_columns(df):
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def collect_by_doc_id(df):
    return {row.doc_id: row for row in df.collect()}
