"""Small synthetic corpora and helpers for the tests."""

import random
import re
from collections import Counter
from itertools import cycle

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from isotherm.llm.documents import NULL_ID_SENTINEL, SCHEMAS
from isotherm.llm.tokens import resolve_tokenizer_path
from isotherm.session import create_small_df

# Column names that the operators use internally.
CLASHING_NAMES = (
    "doc text_hash row kept keep_id score fingerprint spans start length ids part piece lot "
    "block line chunk seed position next home conv _shard a.b"
).split()


def table(spark, rows, schema="doc_id long, text string"):
    """Create a multi-partition DataFrame with extra columns to expose column name collisions."""
    values = cycle([F.lit("x"), F.lit(None).cast("string")])
    extra_columns = (value.alias(name) for name, value in zip(CLASHING_NAMES, values))
    return create_small_df(spark, rows, schema).select("*", *extra_columns)


def generate_prose(seed, n_words):
    """Generate sentences of synthetic words mixed with English stop words."""
    rng = random.Random(seed)

    def generate_word():
        if rng.random() < 0.3:
            return rng.choice("the of and to a in is that".split())
        return "".join(
            rng.choices(["ka", "lo", "mir", "tu", "sen", "é", "ra", "vo", "ni"], k=4)
        )

    words = [generate_word() for _ in range(n_words)]
    return " ".join(
        " ".join(words[i : i + 9]).capitalize() + "." for i in range(0, n_words, 9)
    )


def edge_case_rows():
    """Return rows with null, blank or long texts, null, extreme or repeated IDs, and duplicates."""
    long_text = generate_prose("long", 30_000)
    shared_text = generate_prose("shared", 70)
    return [
        (1, None),
        (2, ""),
        (3, " \t\r\n\x0b\x0c"),
        (4, "one"),
        (5, "Ünï 𝒳 日本語 x y \x00 \x1c <|endoftext|>\r\n"),
        (6, long_text),
        (7, long_text.replace(" ", " \n", 40)),
        (8, "z" * 20_000),
        (9, shared_text),
        (9, shared_text),
        (9, shared_text.replace(" ", "  ")),
        (9, generate_prose("other", 60)),
        (None, shared_text),
        (None, generate_prose("nameless", 55)),
        (None, None),
        (-(2**63), generate_prose("lowest", 52)),
        (2**63 - 2, generate_prose("lowest", 52).upper()),
    ]


def read_stored_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    arrow_table = pq.read_table(
        f"{data_dir}/{table_name}.parquet", columns=list(columns)
    )
    return [tuple(row.values()) for row in arrow_table.to_pylist()]


def run_corpus_sql(data_dir, sql):
    with duckdb.connect(config={"threads": 2}) as connection:
        for name in SCHEMAS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return connection.sql(sql).to_arrow_table()


def order_of(doc_id):
    return NULL_ID_SENTINEL if doc_id is None else doc_id


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return re.sub("[A-Z]", lambda match: match[0].lower(), text)


def collect_multiset(df, *columns):
    """Collect a DataFrame's rows as a multiset of tuples."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def reference_token_ids(tokenizer_name, texts, eos_id):
    """Encode each full text directly with the tokenizer and append ``eos_id``."""
    tokenizer = Tokenizer.from_file(resolve_tokenizer_path(tokenizer_name))
    tokenizer.encode_special_tokens = True
    return [
        [*tokenizer.encode(text or "", add_special_tokens=False).ids, eos_id]
        for text in texts
    ]
