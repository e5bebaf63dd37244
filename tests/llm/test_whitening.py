import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pytest import approx

from stockwright.llm import whitening
from stockwright.llm.subspace_iteration import compute_leading_eigenpairs
from stockwright.llm.whitening import fit_whitening, whiten
from tests.llm.support import (
    assert_conflicting_columns_preserved,
    make_df,
    with_conflicting_columns,
)
from tests.support import collect_rows

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"
SPECTRA = {
    "nearly flat": np.linspace(1.05, 0.95, 64),
    "power law": 1 / np.arange(1, 301) ** 1.5,
    "one giant": np.array([1e9, *np.linspace(2, 1, 99)]),
    "steep": 0.5 ** np.arange(80),
    "flat with dead axes": np.array([*np.linspace(1.1, 1, 90), 0, 0, 0]),
    "tie across the cut": np.array([5] * 10 + [2] * 60 + [1] * 30, float),
    "tight cluster across the cut": np.array(
        [*np.linspace(2 + 1e-6, 2, 70), *[1] * 130]
    ),
    "low rank": np.array([3, 2, 1] + [0] * 97, float),
    "all equal": np.ones(70),
}


def solve(spectrum: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[int]]:
    """Return a matrix with this spectrum, its top 32 eigenpairs, and each product's block width."""
    rotation = np.linalg.qr(
        np.random.default_rng(3).standard_normal([len(spectrum)] * 2)
    ).Q
    matrix = rotation * spectrum @ rotation.T
    block_widths = []

    def multiply(block):
        block_widths.append(block.shape[1])
        return matrix @ block

    return (
        matrix,
        *compute_leading_eigenpairs(multiply, len(spectrum), 32),
        block_widths,
    )


@pytest.mark.parametrize("name", SPECTRA)
def test_leading_eigenpairs_match_known_spectrum(name):
    spectrum = SPECTRA[name]
    matrix, eigenvalues, eigenvectors, _ = solve(spectrum)
    assert eigenvalues == approx(spectrum[:32], abs=1e-12 * spectrum[0])
    assert eigenvectors.T @ eigenvectors == approx(np.eye(32), abs=1e-12)
    assert matrix @ eigenvectors == approx(
        eigenvectors * eigenvalues, abs=1e-12 * spectrum[0]
    )


def test_filtered_iteration_needs_fewer_block_products_than_plain_iteration():
    spectrum = SPECTRA["nearly flat"]
    *_, block_widths = solve(spectrum)
    assert math.log(1e-13) / math.log(spectrum[48] / spectrum[31]) > 1000
    assert len(block_widths) < 30 and max(block_widths) == 48


def test_whitening_matches_full_eigendecomposition(spark):
    rng = np.random.default_rng(0)
    matrix = 1e6 + rng.standard_normal((400, 20)) * 0.6 ** np.arange(20) @ rng.random(
        (20, 20)
    )
    matrix = np.vstack([matrix, matrix[:1], matrix[:1]])
    invalid_vectors = [
        None,
        [],
        [1.0],
        [None] * 20,
        *([value] * 20 for value in (math.nan, math.inf, 1e300)),
    ]
    rows = [
        *enumerate(matrix.tolist()),
        *((None, vector) for vector in invalid_vectors),
    ]
    embeddings_df = with_conflicting_columns(
        make_df(spark, rows, VECTORS_SCHEMA), "whitened", "length", "slab"
    )

    model = fit_whitening(embeddings_df, 4)
    actual = collect_rows(whiten(embeddings_df, model).orderBy("vec_id"))

    centred = matrix - matrix.mean(axis=0)
    variances, components = np.linalg.eigh(centred.T @ centred / len(matrix))
    top_variances = variances[:-5:-1]
    components = components[:, :-5:-1]
    signs = np.sign(components[np.abs(components).argmax(axis=0), range(4)])
    whitened = np.array([row["whitened"] for row in actual[len(invalid_vectors) :]])
    assert whitened == approx(
        centred @ (components * signs) / np.sqrt(top_variances), abs=1e-7
    )
    assert model.count == len(matrix) and model.explained == approx(
        top_variances / variances.sum()
    )
    assert np.cov(whitened.T, bias=True) == approx(np.eye(4), abs=1e-9)
    assert model.identity_error < 1e-9
    assert [row["whitened"] for row in actual[: len(invalid_vectors)]] == [None] * len(
        invalid_vectors
    )
    assert_conflicting_columns_preserved(actual)


@pytest.mark.parametrize(
    "vectors, whitened",
    [
        ([], []),
        ([None], [None]),
        ([[0.1, 0.7]] * 3, [[]] * 3),
        ([[0.0, 0.0, 5.0], [6.0, 8.0, 5.0]], [[approx(-1)], [approx(1)]]),
    ],
)
def test_drops_zero_variance_components(spark, vectors, whitened):
    embeddings_df = make_df(spark, list(enumerate(vectors)), VECTORS_SCHEMA)
    actual = collect_rows(
        whiten(embeddings_df, fit_whitening(embeddings_df)).orderBy("vec_id")
    )
    assert [row["whitened"] for row in actual] == whitened


def test_multi_partition_fit_matches_numpy_and_scans_input_once(spark, monkeypatch):
    monkeypatch.setattr(whitening, "MAX_TASK_ENTRIES", 100)
    monkeypatch.setattr(whitening, "MAX_COLLECTED_SUMS", 2)
    matrix = 1e6 + np.random.default_rng(1).standard_normal((80, 5)) * [9, 7, 5, 3, 1]
    # The first half is exactly representable in float32; the second half would lose precision.
    matrix[:40] = matrix[:40].round()
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    vector_col = F.get(F.lit(matrix.tolist()), F.col("id").cast("int"))
    embeddings_df = spark.range(80, numPartitions=8).select(
        vector_col.alias("embedding")
    )
    model = fit_whitening(embeddings_df.mapInArrow(count_rows, embeddings_df.schema))

    assert rows_read.value == model.count == 80
    assert model.mean == approx(matrix.mean(axis=0), abs=1e-8)
    assert model.variances == approx(
        np.linalg.eigvalsh(np.cov(matrix.T, bias=True))[::-1], rel=1e-9
    )
