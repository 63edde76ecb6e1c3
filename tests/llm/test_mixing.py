import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import lit, sqrt

from lapledger.llm.mixing import mix_sources, poisson_quantile, compute_sampling_rates
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, with_clashing_columns


@pytest.fixture(scope="module")
def docs(spark):
    sources = ["large"] * 3000 + ["small"] * 600 + [None] * 300 + ["unwanted"] * 100
    return documents(
        spark, [(doc_id, "x" * 9, source) for doc_id, source in enumerate(sources)]
    )


@pytest.mark.parametrize("rate", [0.0, 0.01, 0.7, 3.5, 40.0, 5000.0])
def test_poisson_quantile_inverts_cdf(rate):
    probabilities = (np.arange(500) + 0.5) / 500
    pmf = (
        [math.exp(k * math.log(rate) - rate - math.lgamma(k + 1)) for k in range(6000)]
        if rate
        else [1.0]
    )
    counts = poisson_quantile(
        pa.array(probabilities), pa.array([rate] * len(probabilities))
    )
    assert (
        counts.to_pylist()
        == np.searchsorted(np.cumsum(pmf), probabilities, "right").tolist()
    )


def test_sampling_rates_reflect_source_weights_and_sizes(docs):
    rates = {
        row.source: row.rate
        for row in compute_sampling_rates(
            docs, {"large": 1, "small": 2, None: 1}, epochs=3
        ).collect()
    }
    assert rates == pytest.approx(
        {"large": 1.0, "small": 10.0, None: 10.0, "unwanted": 0.0}
    )


def test_poisson_sampling_matches_target_source_proportions(docs):
    rows = mix_sources(docs, {"large": 1, "small": 2, None: 1}, epochs=3).collect()
    assert Counter(row.source for row in rows) == pytest.approx(
        {"large": 3000, "small": 6000, None: 3000}, rel=0.06
    )
    counts = np.bincount(
        [row.doc_id for row in rows if row.source == "large"], minlength=3000
    )
    assert (counts.var(), (counts == 0).mean()) == pytest.approx(
        (1, math.exp(-1)), rel=0.1
    )
    assert len({(row.doc_id, row.copy) for row in rows}) == len(rows)


def test_shuffle_order_is_global_and_independent_of_partitioning(docs):
    rows = mix_sources(docs, sqrt("size"), epochs=2).collect()
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert abs(np.corrcoef(range(len(rows)), [row.doc_id for row in rows])[0, 1]) < 0.05
    repartitioned_df = mix_sources(
        docs.repartition(7),
        sqrt("size"),
        epochs=2,
        partition_bytes=4000,
        copies_per_run=2,
    )
    assert repartitioned_df.collect() == rows
    assert mix_sources(docs, sqrt("size"), epochs=2, seed=1).collect() != rows


def test_more_epochs_only_add_copies(docs):
    smaller_sample, larger_sample = (
        {*mix_sources(docs, lit(1), epochs=epochs).collect()} for epochs in (1, 1.5)
    )
    assert smaller_sample < larger_sample


def test_preserves_edge_case_rows_and_clashing_columns(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (100, "twice"),
        (100, "twice"),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    mixed_rows = mix_sources(docs, {"web": 1}, epochs=30).collect()
    assert {(row.doc_id, row.text) for row in mixed_rows} == set(rows)
    assert (
        {row.rate for row in mixed_rows}
        == {row["odd name.with a dot"] for row in mixed_rows}
        == {"mine"}
    )
    assert set(
        Counter(row.copy for row in mixed_rows if row.doc_id == 100).values()
    ) == {2}


def test_empty_input_or_weights_return_no_rows(spark, docs):
    assert mix_sources(documents(spark, []), sqrt("size")).collect() == []
    assert mix_sources(docs, {}).collect() == []


@pytest.mark.parametrize("weight", [-1, math.nan, math.inf])
def test_rejects_invalid_weights(docs, weight):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(docs, {"large": weight, "small": 1})
