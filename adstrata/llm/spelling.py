"""Group spelling variants by mapping rare words to much more frequent words at edit distance one."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    length,
    lit,
    make_valid_utf8,
    regexp_extract_all,
    when,
)

from adstrata.functions.text import ascii_lower
from adstrata.llm.frames import text_or_empty
from adstrata.llm.gram_index import GramSettings, find_one_edit_pairs
from adstrata.operators.components import resolve_roots
from adstrata.runtime import write_aside

# ASCII letters and the Latin-1 range U+00C0 to U+00FF.
LETTER_PATTERN = r"[A-Za-zÀ-ÿ]"
MIN_LENGTH = 6
MIN_COUNT = 5
DOMINANCE_RATIO = 5


def extract_word_occurrences(
    docs: DataFrame, min_length: int = MIN_LENGTH, letter_pattern: str = LETTER_PATTERN
) -> DataFrame:
    """Return one (``doc_id``, ``word``) row per run of at least ``min_length`` letters, with ASCII lowercased.

    Null and empty texts produce no rows, and input rows are not deduplicated. All of a text's words are held in
    memory while they are exploded, which takes about ten times the size of the text.
    """
    words = explode(
        regexp_extract_all(
            text_or_empty(), lit(f"{letter_pattern}{{{min_length},}}+"), 0
        )
    )
    return docs.select("doc_id", words.alias("word")).withColumn(
        "word", ascii_lower(col("word"))
    )


def group_variants(
    occurrences: DataFrame,
    min_length: int = MIN_LENGTH,
    min_count: int = MIN_COUNT,
    dominance_ratio: float = DOMINANCE_RATIO,
    gram_settings: GramSettings = GramSettings(),
) -> DataFrame:
    """Return one row per ``word`` with at least ``min_length`` code points and at least ``min_count`` occurrences.

    ``n`` is the word's frequency and ``n_near`` counts its neighbours at edit distance one (a code point insertion,
    deletion or substitution). ``form`` is the most frequent neighbour, with ties broken by code point order, and
    ``form_n`` is its frequency. Both are null unless ``form_n`` is at least ``dominance_ratio`` times ``n``.
    ``root`` is the word reached by following ``form`` links transitively.

    Null words and other columns are ignored, and empty input produces no rows. Words of any length are compared
    in full; indexing a word takes about 100 bytes per letter.
    """
    if dominance_ratio <= 1:
        raise ValueError(
            "a form must be commoner than its variants, or forms could lead in a circle"
        )
    counts = occurrences.groupBy(make_valid_utf8("word").alias("word")).agg(
        count("*").alias("n")
    )
    vocabulary = write_aside(
        counts.where((col("n") >= min_count) & (length("word") >= min_length))
    )

    symmetric_pairs_expr = "stack(2, word, n, other, other_n, other, other_n, word, n) AS (word, n, other, other_n)"
    dominant = when(col("best.other_n") >= dominance_ratio * col("n"), col("best"))
    neighbour_stats = write_aside(
        find_one_edit_pairs(vocabulary, gram_settings)
        .selectExpr(symmetric_pairs_expr)
        .groupBy("word", "n")
        .agg(
            count("*").alias("n_near"),
            expr("min(struct(-other_n, other, other_n)) AS best"),
        )
        .select(
            "word",
            "n_near",
            dominant["other"].alias("form"),
            dominant["other_n"].alias("form_n"),
        )
    )
    edges = neighbour_stats.where("form IS NOT NULL").selectExpr(
        "'' AS cohort", "word AS id", "form AS parent"
    )
    roots = resolve_roots(edges).selectExpr("id AS word", "parent AS root")
    enriched = vocabulary.join(neighbour_stats, "word", "left").join(
        roots, "word", "left"
    )
    return enriched.selectExpr(
        "word",
        "form",
        "coalesce(root, word) AS root",
        "n",
        "coalesce(n_near, 0) AS n_near",
        "form_n",
    )
