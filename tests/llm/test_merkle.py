import pytest

from stockwright.llm.merkle import audit_corpus, build_manifest, verify_documents
from stockwright.sources.outputs import OutputFolder
from tests.llm import merkle_trees
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_df,
    make_random_text,
    to_sorted_tuples,
    with_conflicting_columns,
)
from tests.support import collect_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, source string, lang string, n_chars bigint"
)
MANIFEST_SCHEMA = (
    "doc_id bigint, source string, position bigint, leaf string, subroot string, root string, "
    "proof array<struct<left: binary, right: binary>>"
)
DOCUMENT_COLUMNS = ["doc_id", "text", "source", "lang", "n_chars"]

# U+FF5E sorts before the emoji in UTF-8, but after it in UTF-16.
SOURCES = [None, "", "top", "s", "Z", "～", "🙂"]
EDGE_CASE_ROWS = [
    *(
        (*row, SOURCES[index // 2], None, None)
        for index, row in enumerate(EDGE_CASE_TEXTS)
    ),
    (5, make_random_text(5, 30_000), "🙂", "-", -1),
]


def documents(source_sizes: list[int]) -> list[tuple]:
    """Build the given number of documents per source, with IDs interleaved across sources."""
    return [
        (n * len(source_sizes) + source, f"text {n}", f"source {source}", "en", n)
        for source, size in enumerate(source_sizes)
        for n in range(size)
    ]


def build_manifest_rows(docs, fanout: int = 3) -> list[dict]:
    return [
        row
        | {
            "proof": [
                (level["left"].hex(), level["right"].hex()) for level in row["proof"]
            ]
        }
        for row in collect_rows(build_manifest(docs, fanout=fanout))
    ]


def expected(rows: list[tuple], fanout: int = 3) -> list[dict]:
    return merkle_trees.manifest(
        [dict(zip(DOCUMENT_COLUMNS, row)) for row in rows], fanout
    )


@pytest.mark.parametrize(
    "sizes, fanout",
    [
        ([1], 3),
        ([1, 2, 3, 4, 81, 82, 243, 244, 730], 3),
        ([1] * 257 + [300], 2),
        ([401], 20),
    ],
)
def test_proofs_match_reference_implementation(spark, many_partitions, sizes, fanout):
    rows = documents(sizes)
    actual = build_manifest_rows(make_df(spark, rows[::-1], DOCUMENTS_SCHEMA), fanout)
    assert to_sorted_tuples(actual) == to_sorted_tuples(expected(rows, fanout))


def test_manifest_has_a_leaf_for_every_edge_case_row(spark):
    docs = with_conflicting_columns(
        make_df(spark, EDGE_CASE_ROWS, DOCUMENTS_SCHEMA),
        "tree",
        "digest",
        "index",
        "leaf",
    )
    assert to_sorted_tuples(build_manifest_rows(docs)) == to_sorted_tuples(
        expected(EDGE_CASE_ROWS)
    )


def test_only_unchanged_documents_are_verified(spark):
    rows = [
        *EDGE_CASE_ROWS,
        (1, "a", "b", "en", 1),
        (2, "", "b", "en", 0),
        (3, "c", "b", "en", 1),
    ]
    manifest = OutputFolder(spark).write_table(
        "manifest", build_manifest(make_df(spark, rows, DOCUMENTS_SCHEMA))
    )
    changed_rows = [
        (1, "a ", "b", "en", 1),
        (2, None, "b", "en", 0),
        (3, "c", "Z", "en", 1),
    ]
    unknown_row = (4, "a", "b", "en", 1)
    docs = make_df(
        spark, [*EDGE_CASE_ROWS, *changed_rows, unknown_row], DOCUMENTS_SCHEMA
    )
    actual = collect_rows(
        verify_documents(
            with_conflicting_columns(docs, "owner", "proof", "root"), manifest
        )
    )
    failed = {row["doc_id"]: row for row in actual if not row["verified"]}
    assert len(actual) == len(EDGE_CASE_ROWS) + 4 and sorted(failed) == [1, 2, 3, 4]
    proofs = {row["doc_id"]: row["proof"] for row in expected(rows)}
    for row in changed_rows:
        leaf = merkle_trees.leaf(dict(zip(DOCUMENT_COLUMNS, row)))
        assert failed[row[0]]["folded_root"] == merkle_trees.fold(leaf, proofs[row[0]])
    assert failed[4]["root"] is None and failed[4]["folded_root"] is None


def run_audit(
    spark, rows: list[tuple], baseline_rows: list[tuple], trusted_root: str
) -> dict:
    """Audit ``rows`` against a manifest of ``baseline_rows`` and return findings by document ID."""
    entries = expected(baseline_rows)
    for entry in entries:
        entry["proof"] = [tuple(map(bytes.fromhex, level)) for level in entry["proof"]]
    manifest = make_df(
        spark, [tuple(entry.values()) for entry in entries], MANIFEST_SCHEMA
    )
    docs = with_conflicting_columns(
        make_df(spark, rows, DOCUMENTS_SCHEMA), "surplus", "finding", "verified"
    )
    return dict(audit_corpus(docs, manifest, trusted_root).collect())


def test_audit_reports_added_removed_and_changed_documents(spark):
    doc0, doc1, doc2, doc3, doc4 = documents([5])
    baseline_rows = [*EDGE_CASE_ROWS, doc0, doc1, doc2, doc3]
    current_rows = [*EDGE_CASE_ROWS, doc0, doc0, (1, "edited", *doc1[2:]), doc3, doc4]
    current_rows.remove(next(row for row in EDGE_CASE_ROWS if row[0] is None))
    findings = run_audit(
        spark, current_rows, baseline_rows, expected(baseline_rows)[0]["root"]
    )
    assert findings == {
        0: "added",
        1: "changed",
        2: "removed",
        4: "added",
        None: "removed",
    }


def test_tampered_manifest_fails_audit_against_trusted_root(spark):
    doc0, doc1 = documents([2])
    edited_rows = [doc0, (1, "edited", *doc1[2:])]
    findings = run_audit(
        spark, edited_rows, edited_rows, expected([doc0, doc1])[0]["root"]
    )
    assert findings == {0: "changed", 1: "changed"}


def test_empty_input_returns_no_rows(spark):
    docs = make_df(spark, [], DOCUMENTS_SCHEMA)
    assert collect_rows(verify_documents(docs, build_manifest(docs))) == []


def test_rejects_fanout_of_one(spark):
    with pytest.raises(ValueError):
        build_manifest(make_df(spark, [], DOCUMENTS_SCHEMA), fanout=1)
