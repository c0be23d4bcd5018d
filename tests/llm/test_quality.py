"""Test text statistics against a pure-Python reference and decision lists on held-out rows."""

import random
import tracemalloc
from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col, lit

from adstrata.llm import quality
from adstrata.llm.batches import TextBatch
from adstrata.llm.decision_list import Condition, DecisionList, learn_decision_list
from adstrata.llm.frames import proportional_sample

BASE_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


@pytest.mark.parametrize("piece", ["a b ", "a\nb\n"], ids=["words", "lines"])
def test_peak_memory_is_under_500_mb_for_large_text_of_single_letters(piece):
    texts = TextBatch.of(pa.array([piece * 5_000_000]))
    tracemalloc.start()
    (counts,), (_, peak_bytes) = (
        quality._compute_counts(texts).to_pylist(),
        tracemalloc.get_traced_memory(),
    )
    tracemalloc.stop()
    assert (
        counts["n_words"],
        counts["n_repeat_words"],
        counts["n_distinct_words"],
    ) == (10_000_000, 10_000_000, 2)
    assert peak_bytes < 500_000_000


def test_learned_rules_generalise_to_held_out_documents(spark, small_tables):
    docs, labels = (
        spark.read.parquet(f"{small_tables}/{name}.parquet")
        for name in ("documents", "labels")
    )
    stats_df = quality.with_statistics(docs)
    rules = quality.learn_quality_rules(stats_df, labels.where("doc_id % 2 = 0"))
    holdout_df = (
        quality.with_quality_decisions(stats_df, rules)
        .join(labels, "doc_id")
        .where("doc_id % 2 = 1 AND NOT base_failed")
    )
    retention_rates = dict(
        holdout_df.groupBy("quality").agg(avg(col("kept").cast("int"))).collect()
    )
    assert retention_rates[1] > 0.98
    assert retention_rates[0] < 0.5


def test_recovers_conjunctions_from_noisy_labels(spark):
    rng = np.random.default_rng(0)
    pdf = pd.DataFrame(rng.random((6000, 4)), columns=list("abcd"))
    pdf["good"] = ~((pdf.a > 0.85) | ((pdf.b <= 0.3) & (pdf.c > 0.6)))
    pdf["label"] = pdf.good ^ (rng.random(len(pdf)) < 0.05)
    rules = learn_decision_list(
        spark.createDataFrame(pdf[:4000]), "abcd", col("label"), training_rows=3000
    )
    assert 2 <= len(rules.rules) <= 4
    assert (
        spark.createDataFrame(pdf[4000:]).where(rules.verdict() != col("good")).count()
        < 30
    )


@pytest.mark.parametrize("seed", range(3))
def test_learns_rule_from_heavily_duplicated_rows(spark, seed):
    df = spark.range(600_000).selectExpr(
        "id < 200000 AS good", "if(good, id / 200000, 2 + id % 3) AS a"
    )
    counts = Counter(proportional_sample(df, 900, seed)["a"].to_pylist())
    assert counts.total() == 900 and [
        counts[value] for value in (2, 3, 4)
    ] == pytest.approx([200] * 3, abs=20)
    rules = learn_decision_list(df, "a", col("good"), training_rows=900, seed=seed)
    assert df.where(rules.verdict() != col("good")).count() == 0


def test_learns_no_rules_from_noise_or_single_class(spark):
    df = spark.range(2000).selectExpr(
        "rand(1) AS a", "rand(200) AS b", "rand(30000) < 0.9 AS noise"
    )
    assert learn_decision_list(df, "ab", col("noise")) == DecisionList(())
    assert learn_decision_list(df, "ab", lit(False)) == DecisionList((), default=False)


def test_first_matching_rule_takes_precedence(spark):
    rules = DecisionList(
        (
            (Condition("a", True, 1), Condition("b", False, 0)),
            (Condition("a", True, 0),),
        )
    )
    df = spark.createDataFrame(
        [(2, 0), (2, None), (1, 0), (0, 0), (None, 0)], "a int, b int"
    )
    assert list(map(tuple, df.select(rules.verdict(), rules.reason()).collect())) == [
        (False, "a > 1 AND b <= 0"),
        (False, "a > 0"),
        (False, "a > 0"),
        (True, None),
        (True, None),
    ]
