"""Tests for each pipeline stage on a synthetic corpus with toxic, duplicate and edge-case rows."""

import random
from collections import Counter
from pathlib import Path
from urllib.parse import urlparse

import corpus_pipeline
from dealwake.llm.queries import read_corpus_table
from dealwake.workspace import materialize, scratch_path
from tests.llm.corpora import (
    create_documents_df,
    replace_random_words,
    add_toxic_words,
    generate_text,
    table,
)


def write_corpus(spark, corpus_dir, rows, toxicity_labels):
    create_documents_df(spark, rows).write.parquet(f"{corpus_dir}/documents.parquet")
    table(spark, toxicity_labels, "doc_id bigint, toxic int").write.parquet(
        f"{corpus_dir}/labels.parquet"
    )
    return str(corpus_dir)


def test_each_stage_removes_only_expected_rows(spark, tmp_path):
    rng = random.Random(1)
    clean = [
        (n, generate_text(rng, 300), "web" if n % 4 else "books") for n in range(300)
    ]
    toxic = [
        (n, add_toxic_words(rng, generate_text(rng, 100)), "web")
        for n in range(300, 360)
    ]
    duplicates = [
        (400, clean[0][1].replace("ba", "BA"), "books"),
        clean[1],
        (401, replace_random_words(rng, clean[2][1], 2), "web"),
    ]
    edge_cases = [
        (500, None, None),
        (501, "", "web"),
        (None, "no id", "web"),
        (502, generate_text(rng, 30_000), "books"),
    ]
    toxicity_labels = [
        *((n, int(n >= 300)) for n in range(100, 340)),
        (None, 1),
        (7, None),
    ]
    corpus_dir = write_corpus(
        spark, tmp_path, [*clean, *toxic, *duplicates, *edge_cases], toxicity_labels
    )

    docs_df, outputs = read_corpus_table(spark, corpus_dir, "documents"), []
    columns = docs_df.columns
    id_counts = [Counter(row.doc_id for row in docs_df.collect())]
    for _, stage in corpus_pipeline.STAGES:
        docs_df = materialize(stage(spark, docs_df, corpus_dir))
        outputs.append(docs_df)
        id_counts.append(
            Counter(row.doc_id for row in docs_df.select("doc_id").collect())
        )

    removed = [
        sorted(filter(lambda n: n is not None, before - after))
        for before, after in zip(id_counts, id_counts[1:])
    ]
    assert removed[:3] == [list(range(300, 360)), [0, 1, 500], [401]]
    assert (
        removed[3]
        and all(n % 4 for n in removed[3])
        and not id_counts[4] - id_counts[3]
    )
    assert id_counts[5].keys() == id_counts[4].keys()
    assert all(output.columns == columns for output in outputs[:-1])


def test_only_stage_outputs_remain_in_scratch_dir(spark, tmp_path):
    rng = random.Random(2)
    rows = [(n, generate_text(rng, 50), "web") for n in range(20)]
    corpus_dir = write_corpus(
        spark, tmp_path, [*rows, (20, rows[0][1], "web")], [(n, 0) for n in range(20)]
    )
    scratch_dir = Path(urlparse(scratch_path(spark, "unused")).path).parent
    existing_paths = set(scratch_dir.iterdir())

    assert {
        row.doc_id for row in corpus_pipeline.run(spark, corpus_dir).collect()
    } == set(range(1, 21))
    remaining_names = [
        path.name.rpartition("-")[0]
        for path in set(scratch_dir.iterdir()) - existing_paths
    ]
    assert sorted(remaining_names) == sorted(name for name, _ in corpus_pipeline.STAGES)


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert (
        corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).collect()
        == []
    )
