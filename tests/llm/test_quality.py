import zlib

import numpy as np
import pandas as pd
import pytest

from ledgerlens.llm import queries
from ledgerlens.llm.quality import (
    QualityModel,
    filter_by_quality_score,
    compute_document_statistics,
)
from ledgerlens.workspace import create_local_df
from tests.llm.samples import make_documents_df, generate_text

HIGH_QUALITY_TEXTS = [generate_text(seed, 40 + 3 * seed) for seed in range(90)]
# Deliberately corrupted texts.
LOW_QUALITY_TEXTS = [
    generate_text(seed, 80).replace(" ", " | ") for seed in range(100, 110)
]
LOW_QUALITY_TEXTS += [
    generate_text(seed, 20).upper().replace(" ", "!! ") * 4 for seed in range(110, 120)
]
LOW_QUALITY_TEXTS += [(generate_text(seed, 1) + " ") * 90 for seed in range(120, 130)]


def make_labels_df(spark, rows):
    return create_local_df(spark, rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def measured(spark):
    return compute_document_statistics(
        make_documents_df(spark, enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    )


@pytest.fixture(scope="module")
def model(spark, measured):
    return QualityModel.fit(
        measured,
        make_labels_df(
            spark,
            enumerate([1] * len(HIGH_QUALITY_TEXTS) + [0] * len(LOW_QUALITY_TEXTS)),
        ),
    )


def test_saved_model_filters_out_unseen_low_quality_documents(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    unseen_df = make_documents_df(
        spark,
        [
            (1, generate_text(500, 150)),
            (2, generate_text(501, 150).replace(" ", " | ")),
            (3, "buy " * 200),
        ],
    )
    filtered_df = filter_by_quality_score(
        unseen_df, QualityModel.load(spark, str(tmp_path / "model.json")), 0.3
    )
    assert [row.doc_id for row in filtered_df.collect()] == [1]


@pytest.mark.parametrize(
    ("labels", "score"),
    [
        ([], 0.5),
        (
            [
                (0, 1),
                (0, 1),
                (1, 1),
                (2, 0),
                (2, 1),
                (3, None),
                (None, 0),
                (4, 7),
                (999, 0),
            ],
            0.75,
        ),
    ],
    ids=["no labels", "one class after cleaning"],
)
def test_score_is_constant_when_a_class_is_missing(spark, measured, labels, score):
    fitted_model = QualityModel.fit(measured, make_labels_df(spark, labels))
    np.testing.assert_allclose(
        measured.select(fitted_model.score("statistics")).collect(), score
    )
