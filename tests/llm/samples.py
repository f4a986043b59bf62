"""Small test corpora and helpers. All texts in this folder are synthetic."""

import random
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from ledgerlens.workspace import create_local_df

_SYLLABLES = (
    "ba ce di fo gu ha je ki lo mu na pe qui ro su ta ve wi xo zu ción ñe üb".split()
)
_STOP_WORDS = "the of and to in is it on as at".split()

# Names that collide with the operators' internal columns, plus one that needs quoting.
CONFLICTING_COLUMNS = """key doc item root node bucket number lines count rank length ids start shard slot size score
    statistics label quality words template hash cut dropped paragraphs first_id contaminated removed_lines
    removed_words n_tokens kept _range _position _salt a.b""".split()


def generate_text(seed: int, num_words: int) -> str:
    """Generate pseudo-random sentences. Texts from different seeds have no long passage in common."""
    rng, words = random.Random(seed), []
    for _ in range(num_words):
        is_stop_word = rng.random() < 0.3
        word = (
            rng.choice(_STOP_WORDS)
            if is_stop_word
            else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
        )
        word = word.capitalize() if not words or words[-1].endswith(".") else word
        words.append(word + rng.choices(["", ",", "."], [17, 1, 2])[0])
    return " ".join(words)


def replace_words(text: str, seed: int, num_edits: int) -> str:
    """Return `text` with `num_edits` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = "".join(rng.choices(_SYLLABLES, k=6))
    return " ".join(words)


def make_documents_df(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    return create_local_df(spark, rows, "doc_id bigint, text string").repartition(3)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            name: lit(name if len(name) % 2 else None).cast("string")
            for name in CONFLICTING_COLUMNS
        }
    )


# Nulls, blank texts, a duplicate row, a duplicate ID, a duplicate text, unusual whitespace and two very long texts.
EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \t\r\n\n"),
    (None, None),
    (None, generate_text(900, 70)),
    (4, generate_text(901, 80)),
    (4, generate_text(901, 80)),
    (5, generate_text(902, 60)),
    (5, generate_text(903, 60)),
    (-6, generate_text(904, 90)),
    (7, generate_text(904, 90)),
    (8, "One word\x0bTWO \x00 語 🙂 <|endoftext|>"),
    (9, generate_text(905, 20_000)),
    (10, "x" * 40_000),
]


def split_words(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().split()


def shingle_set(text: str | None, shingle_size: int) -> set[tuple]:
    words = split_words(text)
    return (
        {
            tuple(words[start : start + shingle_size])
            for start in range(max(len(words) - shingle_size + 1, 1))
        }
        if words
        else set()
    )


def brute_force_cluster_ids(texts: list[str | None], shingle_size: int) -> list[int]:
    """Label each text with the lowest index in its connected component, linking all pairs with Jaccard similarity >= 0.8."""
    shingle_sets, labels = [shingle_set(text, shingle_size) for text in texts], list(
        range(len(texts))
    )
    for i, shingles in enumerate(shingle_sets):
        for j, other_shingles in enumerate(shingle_sets[:i]):
            if shingles and 100 * len(shingles & other_shingles) >= 80 * len(
                shingles | other_shingles
            ):
                min_label, max_label = sorted((labels[j], labels[i]))
                labels = [
                    min_label if label == max_label else label for label in labels
                ]
    return labels


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
