"""End-to-end pipeline test on a synthetic corpus with one test case per stage."""

import pytest

import corpus_pipeline
from tallyray.runtime import create_local_df
from tallyray.sources.outputs import OutputFolder
from tests.llm.corpus import EDGE_CASE_DOCS, documents, replace_words, random_words


@pytest.mark.slow
def test_each_stage_removes_expected_content_and_rerun_is_noop(spark, tmp_path):
    def make_text(seed, *extra_words):
        return " ".join([*random_words(seed, 100), *extra_words])

    passage = random_words(1000, 70)
    benchmark_item = random_words(1001, 20)
    clean = [(seed, make_text(seed)) for seed in range(60)]
    # The insult is synthetic test data.
    toxic = [(seed, make_text(seed, "you", "idiot")) for seed in range(100, 130)]
    duplicates = [(200, make_text(0)), (201, replace_words(random_words(1, 100), {99}))]
    overlapping = [
        (seed, f"{make_text(seed)}{seed} {' '.join(passage)}") for seed in (300, 301)
    ]
    rows = [
        *clean,
        *toxic,
        *duplicates,
        *overlapping,
        (400, make_text(400, *benchmark_item)),
        *EDGE_CASE_DOCS,
    ]
    labels = [(doc_id, int(doc_id >= 100)) for doc_id, _ in clean[9:] + toxic[9:]]
    tables = {
        "documents": documents(
            spark, [(*row, len(row[1] or "")) for row in rows], ", n_chars bigint"
        ),
        "labels": create_local_df(spark, labels, "doc_id bigint, toxic int"),
        "benchmark": create_local_df(
            spark, [(1, " ".join(benchmark_item))], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.coalesce(1).write.parquet(f"{tmp_path}/in/{name}.parquet")
    packed_df = corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out")

    output = OutputFolder(spark, f"{tmp_path}/out")
    remaining_ids = {doc_id for doc_id, _ in rows}
    for (name, _), removed_ids in zip(
        corpus_pipeline.STAGES, (set(range(100, 130)), {200, 201, -1, -2}, set(), {400})
    ):
        remaining_ids -= removed_ids
        stage_df = output.read(name)
        assert (
            stage_df.columns == tables["documents"].columns
            and {row.doc_id for row in stage_df.collect()} == remaining_ids
        )
    final_docs = {row.doc_id: (row.text, row.n_chars) for row in stage_df.collect()}
    assert all(
        final_docs[doc_id] == (text, len(text))
        for doc_id, text in [*clean, (300, f"{make_text(300)}300")]
    )
    assert {row.doc_id for row in packed_df.collect()} == remaining_ids

    assert (
        corpus_pipeline.run(spark, f"{tmp_path}/in", f"{tmp_path}/out").count()
        == packed_df.count()
    )
    assert not list(tmp_path.glob("out/*/v000002*"))
