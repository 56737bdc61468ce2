import re

import pytest

from speakerlake.llm.merkle_manifest import (
    MerkleLayout,
    Manifest,
    proof_digest,
    write_manifest,
)
from speakerlake.llm.queries import read_table
from speakerlake.operators.joins import BROADCAST_LIMIT_CONF
from tests.compare import assert_rows_equal, explain_plan
from tests.llm import by_hand

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint"


def document(doc_id, lang, text="made up") -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": None, "n_chars": 7}


def assert_proofs_valid(manifest: Manifest, docs, rows: list[dict]) -> None:
    expected = [
        (
            doc["doc_id"],
            leaf,
            subroot,
            root,
            by_hand.sha256(*map("".join, proof)),
            root,
            True,
        )
        for doc, leaf, subroot, root, proof in by_hand.merkle_proofs(
            rows, manifest.layout.fan_out
        )
    ]
    assert_rows_equal(
        manifest.audit(docs).withColumn("proof", proof_digest("proof")), expected
    )


def test_proofs_match_reference_tree(spark, corpus, tmp_path, executed):
    docs = read_table(spark, corpus, "documents")
    write_manifest(docs, str(tmp_path))
    rows = by_hand.read_rows(corpus, "documents")
    executed(lambda: assert_proofs_valid(Manifest(spark, str(tmp_path)), docs, rows))


@pytest.mark.parametrize("fan_out", [2, 3])
def test_unbalanced_trees_with_small_blocks(spark, configure, tmp_path, fan_out):
    configure({BROADCAST_LIMIT_CONF: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"})
    sizes = {None: 3, "": 1, "Z": 2, "a": 33, "é": 9, "￿": 16, "😀": 1}
    langs = [lang for lang, size in sizes.items() for _ in range(size)]
    rows = [
        document(40 - n, lang, [None, "", "é-1:"][n % 3])
        for n, lang in enumerate(langs)
    ]
    rows += [document(None, "a"), document(20, "a", "another text under the same id")]
    docs = spark.createDataFrame(rows, SCHEMA).selectExpr(
        "*", "1 leaf", "2 rank", "3 id", "4 tree"
    )
    assert_proofs_valid(
        write_manifest(docs, str(tmp_path), MerkleLayout(fan_out=fan_out), 4),
        docs,
        rows,
    )


def test_tampered_and_unknown_rows_fail_verification(spark, tmp_path):
    rows = [document(n, "en") for n in range(6)] + 4 * [document(9, "en")]
    manifest = write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    *_, root, proof = by_hand.merkle_proofs(rows)[2]
    tampered = document(2, "en", "made over")
    docs = spark.createDataFrame(
        [rows[1], tampered, document(7, "en"), *rows[-2:]], SCHEMA
    )
    tampered_root = by_hand.merkle_root_from_proof(by_hand.merkle_leaf(tampered), proof)
    assert_rows_equal(
        manifest.audit(docs).select("doc_id", "folded_root", "verified"),
        [
            (1, root, True),
            (2, tampered_root, False),
            (7, None, False),
            *2 * [(9, root, True)],
        ],
    )
    assert manifest.nodes.where("level = 1").count() == 4


def test_audits_edge_case_and_tampered_rows_without_shuffling_full_proofs(
    spark, configure, tmp_path
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    rows = [document(n, "en", [None, "", "made up"][n % 3]) for n in range(35)]
    rows += [document(None, "en"), document(7, "en", "the same id"), document(50, None)]
    manifest = write_manifest(spark.createDataFrame(rows, SCHEMA), str(tmp_path))
    audit_rows, expected = [], []
    for doc, leaf, subroot, root, proof in by_hand.merkle_proofs(rows):
        tampered = (
            [doc | {"text": "made over"}]
            if doc["doc_id"] in (None, 3, 20, 34, 50)
            else []
        )
        for row in (doc, doc, *tampered):
            computed_root = by_hand.merkle_root_from_proof(
                by_hand.merkle_leaf(row), proof
            )
            digest = by_hand.sha256(*map("".join, proof))
            audit_rows.append(row)
            expected.append(
                (row["doc_id"], leaf, subroot, root, digest, computed_root, row is doc)
            )
    audited = manifest.audit(spark.createDataFrame(audit_rows, SCHEMA))
    shuffle_inputs = re.findall(
        r"\) Exchange\nInput.*", explain_plan(audited, "formatted")
    )
    assert shuffle_inputs and not any("proof#" in columns for columns in shuffle_inputs)
    assert_rows_equal(audited.withColumn("proof", proof_digest("proof")), expected)


def test_single_leaf_is_root_and_empty_tree_has_no_root(spark, tmp_path):
    rows = [document(5, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    manifest = write_manifest(docs, f"{tmp_path}/one")
    assert manifest.root == by_hand.merkle_leaf(rows[0])
    assert_proofs_valid(manifest, docs, rows)

    empty_manifest = write_manifest(docs.limit(0), f"{tmp_path}/none")
    assert_rows_equal(empty_manifest.audit(docs), [(5, *5 * [None], False)])
    with pytest.raises(FileExistsError):
        write_manifest(docs, f"{tmp_path}/one")
