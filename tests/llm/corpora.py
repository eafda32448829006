"""Helpers for building small synthetic test corpora."""

import random
import re
import string

import pyarrow as pa
import pyarrow.parquet as pq

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABELS_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)

_SYLLABLES = [consonant + vowel for consonant in "bdfklmnprstv" for vowel in "aeioué"]
_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    lines = (" ".join(words[start : start + 12]) for start in range(0, n_words, 12))
    return "\n".join(f"{line.capitalize()}." for line in lines)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text):
    return words_of((text or "").translate(_LOWER))


def make_edge_case_rows():
    """Return (doc_id, text) rows with nulls, duplicates, blanks, unusual Unicode and long text."""
    return [
        (1, None),
        (2, ""),
        (3, " \t\n\x0b\x0c\r "),
        (4, "One"),
        (5, "two WORDS"),
        (6, "Two\twords\n"),
        (None, generate_text("no id", 90)),
        (None, None),
        (7, generate_text("sent twice", 120)),
        (7, generate_text("sent twice", 120)),
        (8, generate_text("same id", 70)),
        (8, generate_text("other text", 80)),
        (9, generate_text("copy", 100)),
        (10, generate_text("copy", 100)),
        (
            -(2**63),
            "ÉCOLE\xa0école 😀 漢字\u2003漢字 a\x00b \x1c\x85 it's  <|endoftext|> İ",
        ),
        (2**63 - 1, "a" * 3000),
        (11, "to and fro " * 300),
        (12, generate_text("long", 110_000)),
        *((20 + i, generate_text(i, 10 * i)) for i in range(12)),
    ]


def make_documents_table(rows):
    """Build an Arrow documents table from (doc_id, text) or (doc_id, text, source) rows."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or 0)
        for doc_id, text, *source in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENTS_SCHEMA.names, row)) for row in records], DOCUMENTS_SCHEMA
    )


def make_documents_df(spark, rows):
    return spark.createDataFrame(make_documents_table(rows))


def write_corpus(data_dir, rows, labels=()):
    pq.write_table(
        make_documents_table(rows), data_dir / "documents.parquet", row_group_size=8
    )
    label_records = [dict(zip(LABELS_SCHEMA.names, row)) for row in labels]
    pq.write_table(
        pa.Table.from_pylist(label_records, LABELS_SCHEMA), data_dir / "labels.parquet"
    )
    return str(data_dir)


def read_rows(data_dir, table_name="documents", columns=("doc_id", "text")):
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return list(zip(*(table[name].to_pylist() for name in columns)))
