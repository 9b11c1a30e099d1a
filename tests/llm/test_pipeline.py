"""Test the corpus pipeline on snapshot documents combined with synthetic test cases."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tallyhouse.scratch import materialize
from tests.llm.support import read_snapshot_rows, add_conflicting_columns


def test_each_stage_drops_expected_documents_and_keeps_clean_ones(spark, snapshot):
    snapshot_rows = read_snapshot_rows(snapshot, "documents")
    benchmark_text = read_snapshot_rows(snapshot, "benchmark")[0]["text"]
    english_texts = [
        row["text"] for row in snapshot_rows if row["lang"] == "en" and row["text"]
    ]
    words = " ".join(english_texts[:40]).split()[::-1]
    clean = words[:200]
    duplicated = words[200:400]
    contaminated = words[400:600]
    long = words[600:] * 9
    synthetic_texts = {
        -9: " ".join(clean),
        -8: " ".join(long),
        -7: " ".join(duplicated),
        -6: " ".join(duplicated).upper(),
        -5: " ".join(duplicated[:-3]),
        -4: " ".join([*contaminated, benchmark_text]),
        -3: "совсем другой язык без метки " * 20,
        -2: "",
        -1: None,
    }
    synthetic_rows = [
        {"doc_id": doc_id, "text": text} for doc_id, text in synthetic_texts.items()
    ]
    table = pa.Table.from_pylist(
        [
            *snapshot_rows,
            *synthetic_rows,
            synthetic_rows[0],
            {"text": synthetic_texts[-9]},
        ]
    )
    conflicting_columns = (
        "rejected",
        "size",
        "row",
        "_lookup_doc_id",
        "epoch",
        "mix_offset",
    )
    docs_df = add_conflicting_columns(
        spark.createDataFrame(table), *conflicting_columns
    )
    columns, doc_ids_by_stage = docs_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == columns
        docs_df = materialize(stage(spark, docs_df, snapshot))
        doc_ids_by_stage[name] = (
            docs_df.select("doc_id").toArrow()["doc_id"].to_pylist()
        )

    def get_synthetic_ids_after(stage_name):
        return sorted(
            doc_id
            for doc_id in doc_ids_by_stage[stage_name]
            if doc_id in synthetic_texts
        )

    assert get_synthetic_ids_after("language_id") == [-9, -9, -8, -7, -6, -5, -4]
    assert len(doc_ids_by_stage["language_id"]) > 0.97 * len(snapshot_rows)
    assert get_synthetic_ids_after("jaccard_dedup") == [-9, -8, -7, -4]
    assert get_synthetic_ids_after("decontamination") == [-9, -8, -7]
    assert set(doc_ids_by_stage["source_mixing"]) < set(
        doc_ids_by_stage["decontamination"]
    )
    assert len(doc_ids_by_stage["source_mixing"]) > len(
        set(doc_ids_by_stage["source_mixing"])
    )
    assert docs_df.columns == columns
    assert docs_df.dtypes[-2:] == [("epoch", "int"), ("mix_offset", "bigint")]


def test_empty_corpus_produces_empty_mix(spark, snapshot, tmp_path):
    for name in ("documents.parquet", "benchmark.parquet"):
        pq.write_table(pq.read_table(Path(snapshot, name)).slice(0, 0), tmp_path / name)
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
