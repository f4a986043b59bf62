"""End-to-end tests for the corpus pipeline. The documents, their noise and the benchmark item are synthetic."""

import numpy as np
import pytest

import corpus_pipeline
from ledgerlens.llm import sieve
from ledgerlens.workspace import create_local_df, stage_as_parquet
from tests.llm.samples import make_documents_df, replace_words, generate_text

ITEM = generate_text(700, 25)
FOOTER = "Follow us on the usual channels."
CLEAN_DOCS = {n: generate_text(n, 80 + 4 * n) for n in range(40)}
LOW_QUALITY_DOCS = {
    n: generate_text(n, 90).upper().replace(" ", "!! ") for n in range(40, 55)
}
DUPLICATE_AND_CONTAMINATED_DOCS = {
    60: CLEAN_DOCS[30],
    61: replace_words(CLEAN_DOCS[31], 0, 2),
    62: f"{generate_text(62, 70)} {ITEM} {generate_text(63, 70)}",
}


def write_inputs(spark, folder, docs_df, labels) -> str:
    docs_df.write.parquet(f"{folder}/documents.parquet")
    create_local_df(spark, labels, "doc_id bigint, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    create_local_df(spark, [(1, ITEM)], "item_id bigint, text string").write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


@pytest.mark.parametrize(
    "findings_are_small", [True, False], ids=["broadcast", "sifted"]
)
def test_only_clean_texts_are_packed(
    spark, encode, tmp_path, monkeypatch, findings_are_small
):
    monkeypatch.setattr(sieve, "fits_broadcast", lambda df: findings_are_small)
    docs_df = make_documents_df(
        spark,
        [
            (n, f"{text}\n{FOOTER}")
            for n, text in (
                CLEAN_DOCS | LOW_QUALITY_DOCS | DUPLICATE_AND_CONTAMINATED_DOCS
            ).items()
        ],
    )
    input_folder = write_inputs(
        spark, tmp_path, docs_df, [(n, int(n in CLEAN_DOCS)) for n in range(5, 50)]
    )
    chunks = corpus_pipeline.run_pipeline(spark, input_folder).collect()
    token_ids_by_doc = {
        chunk.doc_id: np.frombuffer(chunk.ids, "<u4").tolist() for chunk in chunks
    }
    assert token_ids_by_doc == {
        n: [*encode(text if n else f"{text}\n{FOOTER}"), 0]
        for n, text in CLEAN_DOCS.items()
    }
