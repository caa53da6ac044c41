"""End-to-end pipeline test on a corpus with injected edge cases. The toxic term is synthetic."""

from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq

import corpus_pipeline
from cartflow.llm import pieces
from cartflow.llm.corpus import DOCUMENTS, LABELS
from tests.llm.texts import generate_text
from tests.support import make_arrow_table, collect_multiset, values


def test_pipeline_applies_every_stage(spark, tmp_path):
    clean_texts = {i: generate_text(120, i) for i in range(90)} | {
        90: generate_text(30_000, 90),
        None: generate_text(120, 91),
    }
    toxic_texts = {i: f"{generate_text(120, i)} you blorfhead" for i in range(100, 130)}
    texts = (
        clean_texts
        | toxic_texts
        | {
            200: clean_texts[1].upper(),
            201: clean_texts[2] + " again",
            202: None,
            203: "",
        }
    )
    docs = [
        {
            "doc_id": doc_id,
            "text": text,
            "source": "long" if doc_id == 90 else ["a", "b", None][i % 3],
        }
        for i, (doc_id, text) in enumerate(texts.items())
    ]
    labels = [
        {"doc_id": doc_id, "toxic": int(doc_id in toxic_texts)}
        for doc_id in (*range(60), *range(100, 120))
    ]
    pq.write_table(
        make_arrow_table(docs + docs[:1], DOCUMENTS.schema),
        tmp_path / "documents.parquet",
    )
    pq.write_table(make_arrow_table(labels, LABELS.schema), tmp_path / "labels.parquet")

    result_df = corpus_pipeline.run(spark, str(tmp_path))
    output_dir = Path(result_df.inputFiles()[0].removeprefix("file://")).parent.parent
    stage_dfs = [
        spark.read.parquet(str(output_dir / name))
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.columns == DOCUMENTS.read(spark, str(tmp_path)).columns for df in stage_dfs
    )
    non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed_ids = (
        collect_multiset(df, "doc_id") for df in stage_dfs
    )
    assert non_toxic_ids == Counter([*(texts.keys() - toxic_texts.keys()), 0])
    assert non_toxic_ids - exact_dedup_ids == Counter(
        [0, 1, 202]
    ) and exact_dedup_ids - near_dedup_ids == Counter([201])
    assert (
        mixed_ids.keys() <= near_dedup_ids.keys() - {203}
        and max(mixed_ids.values()) == 2
    )

    decoded_col = pieces.decode_tokens("token_ids", pieces.load_vocabulary())
    sequence_numbers, doc_ids, token_ids, decoded_texts = zip(
        *values(result_df, "sequence", "doc_id", "token_ids", decoded_col)
    )
    assert (
        sorted(sequence_numbers) == list(range(mixed_ids.total()))
        and Counter(doc_ids) == mixed_ids
    )
    assert list(decoded_texts) == [texts[doc_id] for doc_id in doc_ids]
    assert len(set(map(tuple, token_ids))) == len(token_ids)
