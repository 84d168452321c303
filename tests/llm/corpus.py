"""Small synthetic corpora and edge cases that every operator must handle."""

from __future__ import annotations

import random
from collections import Counter
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardflow.session import create_literal_df

# Tokenizer edge cases: unusual whitespace, Unicode casing and normalization, special tokens, long repeated runs.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\v\f ",
    "it's IT'S we'll they're '' 'd",
    "a  b   c\n\n d \n e\u00a0 f \u00a0g \u3000 h\u2028i \x1c j\x85k ",
    "ΟΔΟΣ İstanbul ǅ ẞ ﬁ e\u0301 \u0301 한글 \u1112\u1161\u11ab",
    "12345 ½ ٣ 3.14 x2 \U000323b0's \U00011de0's",
    "<|endoftext|>a<|startoftext|><|endoftext|> <|ENDOFTEXT|> <|endoftext",
    "日本語のテキスト。🙂👩\u200d👩\u200d👧 \x00 \ufeff\ufffd</w>",
    "a" * 5000,
    "ab" * 3000 + " " * 700 + "!" * 900,
]
# Names that collide with the operators' output and intermediate columns, plus some that need quoting.
CONFLICTING_COLUMNS = (
    "score",
    "SCORE2",
    "kept",
    "keep_id",
    "class",
    "class_id",
    "key",
    "row_id",
    "salt",
    "carried",
    "count",
    "length",
    "first",
    "digest",
    "content",
    "quality",
    "piece",
    "ids",
    "word",
    "it",
    "part",
    "state",
    "a.b",
    "c`d",
)


def documents(
    spark: SparkSession,
    texts: Iterable[str | None],
    ids: Iterable[int | None] | None = None,
) -> DataFrame:
    pairs = enumerate(texts) if ids is None else zip(ids, texts, strict=True)
    return create_literal_df(
        spark,
        ({"doc_id": doc_id, "text": text} for doc_id, text in pairs),
        "doc_id long, text string",
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*",
        *(
            F.lit("extra").alias(name)
            for name in CONFLICTING_COLUMNS
            if name not in df.columns
        ),
    )


def words(
    rng: random.Random, num_words: int, syllables: str = "ka lo mi nu pe ra so ti vu xe"
) -> list[str]:
    return [
        "".join(rng.choices(syllables.split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    ]


def generate_prose(
    rng: random.Random,
    approx_words: int,
    syllables: str = "ka lo mi nu pe ra so ti vu xe",
) -> str:
    sentences = (
        " ".join(words(rng, rng.randint(4, 12), syllables))
        for _ in range(approx_words // 8 + 1)
    )
    return " ".join(f"{sentence.capitalize()}." for sentence in sentences)


def count_shingles(text: str | None, width: int) -> Counter:
    tokens = (text or "").lower().encode().split()
    return Counter(
        tuple(tokens[start : start + width])
        for start in range(max(1, len(tokens) - width + 1))
    )


def weighted_jaccard(left: Mapping, right: Mapping) -> float:
    intersection = sum(
        min(weight, right[term]) for term, weight in left.items() if term in right
    )
    return intersection / (sum(left.values()) + sum(right.values()) - intersection)
