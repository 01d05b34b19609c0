"""Helpers for building small test corpora. All texts are synthetic."""

import random
import zlib

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.support.tables import make_df

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "two words",
    "  padded\u00a0and\u2003 spaced \u3000 out\x85 \n\n",
    "Ünïcödé İstanbul ΟΔΟΣ straße ﬁn",
    "😀 emoji 👩\u200d👩\u200d👧 and 漢字かな交じり文 한국어",
    "\ufeffnul\x00inside\x1c<s></s><unk> ▁▁ <|endoftext|> <0x41>",
    "it's we'll don't 'quoted' 3.14, 42!? x_y-z",
]


def documents(spark, rows):
    """Build a DataFrame from tuples holding the leading columns of `DOCUMENTS_SCHEMA`."""
    return make_df(spark, DOCUMENTS_SCHEMA, rows)


def make_numbered_documents(spark, texts):
    return documents(spark, list(enumerate(texts)))


def with_extra_columns(df, *names):
    """Add string columns with the given names, plus one whose name needs quoting."""
    return df.withColumns({name: F.lit("extra") for name in (*names, "odd.name")})


def write_documents(folder, rows) -> str:
    names = ("doc_id", "text", "lang", "source", "n_chars")
    types = (pa.int64(), pa.string(), pa.string(), pa.string(), pa.int64())
    records = [dict(zip(names, row)) for row in rows]
    for row in records:
        row["n_chars"] = None if row["text"] is None else len(row["text"])
    table = pa.Table.from_pylist(records, pa.schema(zip(names, types)))
    pq.write_table(table, folder / "documents.parquet")
    return str(folder)


def collect_by_id(df, key="doc_id") -> dict:
    rows = df.collect()
    rows_by_id = {row[key]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def is_held_out(doc_id: int) -> bool:
    return zlib.crc32(str(doc_id).encode()) % 4 == 2


def reference_components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using union-find."""
    parent = {node: node for node in nodes}

    def find_root(node):
        while parent[node] != node:
            node = parent[node]
        return node

    for edge in edges:
        smaller, larger = sorted(map(find_root, edge))
        parent[larger] = smaller
    return {node: find_root(node) for node in parent}


def random_words(
    rng: random.Random, num_words: int, alphabet="abcdefghijklmnop"
) -> list[str]:
    return [
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    ]


def random_text(seed: int, num_words: int) -> str:
    return " ".join(random_words(random.Random(seed), num_words))
