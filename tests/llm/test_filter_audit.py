"""Test the filter audit against sequentially applied filters and reference SQL."""

import duckdb
import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from adstrata.llm import filter_audit, postings
from adstrata.runtime import create_local_df

ID_SETS = st.sets(st.integers(0, 300) | st.integers(0, 2**31 - 1), max_size=120)


def test_evaluates_large_texts_without_materialising_regex_matches(spark, capsys):
    text_expr = "repeat(array('A ', 'AB', 'ab')[id], 10000000) AS text"
    docs = spark.range(3).selectExpr(
        "id AS doc_id", text_expr, "'en' AS lang", "'clash' AS n_words"
    )
    evaluated_df = filter_audit.evaluate_filters(
        docs, filter_audit.default_filters(), "lang"
    )
    evaluated_df.explain()
    assert "regexp_extract_all" not in capsys.readouterr().out
    failed_filters = [
        "".join(name for name in "ABCD" if row.fails[name])
        for row in sorted(evaluated_df.collect())
    ]
    assert failed_filters == ["BC", "AC", "A"]


def test_rejects_too_many_filters(spark):
    docs = create_local_df(spark, [], "doc_id bigint, text string, lang string")
    evaluated_df = filter_audit.evaluate_filters(
        docs, dict.fromkeys("ABCDEFGH", lit(True)), "lang"
    )
    with pytest.raises(ValueError, match="too many orders"):
        filter_audit.audit_orders(filter_audit.build_postings(evaluated_df))


@given(st.lists(ID_SETS, max_size=5), ID_SETS)
def test_posting_list_merges_match_set_operations(id_sets, ids):
    def to_postings(members):
        return np.array(sorted(members), np.int32)

    merged = postings.union(map(to_postings, id_sets))
    assert merged.tolist() == sorted(set().union(*id_sets))
    assert postings.difference(to_postings(ids), merged).tolist() == sorted(
        ids.difference(*id_sets)
    )
    assert (
        postings.galloping_search(merged, to_postings(ids))[0].tolist()
        == np.searchsorted(merged, to_postings(ids)).tolist()
    )
