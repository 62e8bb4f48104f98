"""Label fetched pages by content, so that URLs can be classified before they are fetched."""

import re
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, lit, regexp_count, regexp_replace, when

from tillbook.llm.tables import pack, unpack
from tillbook.operators.frames import evaluate_once

# Words that indicate gambling, drug, adult and advertising spam.
SPAM_WORDS = (
    "ads",
    "bets",
    "casino",
    "jackpot",
    "payday",
    "pills",
    "porn",
    "viagra",
    "xxx",
)

_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(</\1\s*>|\z)|<!--.*?(-->|\z)|<[^<>]*+>|&#?\w++;"
)
_SYMBOL_PATTERN = r"[#*$%&|!]"


def label_pages(
    pages: DataFrame,
    spam_words: Sequence[str] = SPAM_WORDS,
    max_symbol_ratio: float = 0.05,
) -> DataFrame:
    """Add ``good``: whether the visible text of ``html`` has no spam words and few symbols.

    Symbols, including exclamation marks, may make up at most ``max_symbol_ratio`` of the visible
    text. Pages with no visible text or null ``html`` get a null label.
    """
    rows = evaluate_once(
        pack(pages), "visible", regexp_replace("row.html", _MARKUP_PATTERN, " ")
    )
    visible_text = col("visible")
    is_spam = visible_text.rlike(
        rf"(?i)\b(?:{'|'.join(map(re.escape, spam_words)) or '(?!)'})\b"
    )
    exceeds_symbol_ratio = regexp_count(
        visible_text, lit(_SYMBOL_PATTERN)
    ) > max_symbol_ratio * length(visible_text)
    return unpack(
        rows, good=when(visible_text.rlike(r"\S"), ~(exceeds_symbol_ratio | is_spam))
    )
