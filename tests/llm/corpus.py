"""Helpers for building small synthetic test corpora."""

import random
import re
import string

from tests.support import create_df

DOCUMENTS_SCHEMA = {"doc_id": "bigint", "text": "string"}
LABELS_SCHEMA = {"doc_id": "bigint", "quality": "int", "toxic": "int"}
PAGES_SCHEMA = {"page_id": "bigint", "url": "string", "html": "string"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r",
    "x",
    "  two  words  ",
    "nul\0 and \x1c\x1f separators\x85 and\xa0spaces\u2003of\u3000other kinds\u2028",
    "Ünïcödé İstanbul ǅ 漢字かな 😀👩‍👩‍👧 e\u0301 \ufeff\ufffd",
    "it's they'll we'VE 'tis 1,234.56 ٣٤ ½ <|endoftext|> \r\n\r\n\n  \n",
]

# Names of the operators' temporary columns, plus some names that require quoting.
CONFLICTING_COLUMN_NAMES = (
    *(
        "row",
        "key",
        "hash",
        "content",
        "node",
        "draw",
        "cutoff",
        "weight",
        "id_word",
        "text_hash",
    ),
    *(
        "cut",
        "shape",
        "score",
        "visible",
        "stays",
        "row_no",
        "other_doc_id",
        "a.b",
        "with space",
    ),
)


def words_of(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text):
    return (text or "").translate(
        str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    )


def random_words(rng: random.Random, n_words: int) -> list[str]:
    return [
        "".join(rng.choices("aeioulnrst", k=rng.randint(2, 8))) for _ in range(n_words)
    ]


def random_text(rng: random.Random, n_words: int) -> str:
    return " ".join(random_words(rng, n_words))


def apply_random_edits(rng: random.Random, text: str, n_edits: int) -> str:
    words = text.split()
    for pos in rng.sample(range(len(words)), n_edits):
        words[pos] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def create_documents_df(spark, rows, num_partitions=3):
    """Create a DataFrame from (doc_id, text) tuples, or from texts with their index as the id."""
    rows = [
        row if isinstance(row, tuple) else (doc_id, row)
        for doc_id, row in enumerate(rows)
    ]
    return create_df(spark, rows, DOCUMENTS_SCHEMA).repartition(num_partitions)


def with_conflicting_columns(df):
    return df.selectExpr(
        "*", *[f"'mine' AS `{name}`" for name in CONFLICTING_COLUMN_NAMES]
    )


def assert_conflicting_columns_preserved(result_df):
    table = result_df.toArrow()
    assert len(table)
    assert all(
        set(table[name].to_pylist()) == {"mine"} for name in CONFLICTING_COLUMN_NAMES
    )
