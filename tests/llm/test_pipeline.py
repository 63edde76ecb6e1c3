from collections import Counter

import pytest

import corpus_pipeline
from lapledger.workspace import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    junk,
    prose,
    with_clashing_columns,
)

CLEAN_TEXTS = {n: prose(n, 150 + n % 50) for n in range(600)}


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory) -> str:
    path = str(tmp_path_factory.mktemp("corpus"))
    texts = CLEAN_TEXTS | {1000 + n: junk(n) for n in range(120)}
    texts |= {2000 + n: CLEAN_TEXTS[n] for n in range(20)} | {
        3000 + n: f"{CLEAN_TEXTS[n]} More." for n in range(20, 40)
    }
    docs = documents(
        spark,
        [(n, text, "small" if n % 10 == 0 else "large") for n, text in texts.items()],
    )
    with_clashing_columns(docs).write.parquet(f"{path}/documents.parquet")
    labels = [(n, int(n // 1000 != 1)) for n in texts]
    spark.createDataFrame(labels, "doc_id long, quality int").write.parquet(
        f"{path}/labels.parquet"
    )
    return path


def test_each_stage_transforms_previous_stage_output(spark, folder, tokenizer_dir):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    results = [docs]
    for _, stage in corpus_pipeline.STAGES:
        results.append(materialize(stage(spark, results[-1], folder)))
    assert all(df.dtypes == docs.dtypes for df in results[:-1])

    _, filtered, exact_deduped, near_deduped, mixed, encoded = (
        Counter(row.doc_id for row in df.collect()) for df in results
    )
    assert set(filtered) == {*CLEAN_TEXTS, *range(2000, 2020), *range(3020, 3040)}
    assert set(filtered - exact_deduped) == set(range(20))
    assert set(exact_deduped - near_deduped) == set(range(3020, 3040))
    assert set(mixed) < set(near_deduped)
    assert sum(
        count for n, count in mixed.items() if n % 10 == 0
    ) / mixed.total() == pytest.approx(0.25, abs=0.05)
    assert encoded == mixed
    assert all(
        row.round_trip and row.n_tokens == len(row.ids) > 0
        for row in results[-1].collect()
    )
    assert sorted(corpus_pipeline.run(spark, folder).collect()) == sorted(
        results[-1].collect()
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_empty_input(
    spark, folder, tokenizer_dir, name, stage
):
    rows = [
        (n, text, None)
        for n, text in enumerate([*EDGE_CASE_TEXTS, prose(1, 100_000)], 5000)
    ]
    rows += [
        (None, replace_random_words(CLEAN_TEXTS[0], 1, 1)),
        *[(1, CLEAN_TEXTS[1])] * 2,
        *((n, CLEAN_TEXTS[n]) for n in range(2, 60)),
    ]
    docs = with_clashing_columns(documents(spark, rows))
    result_df = stage(spark, docs, folder)
    assert (
        set() < {row.doc_id for row in result_df.collect()} <= {row[0] for row in rows}
    )
    empty_result_df = stage(spark, docs.limit(0), folder)
    assert (empty_result_df.columns, empty_result_df.collect()) == (
        result_df.columns,
        [],
    )
