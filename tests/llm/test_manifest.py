"""The Merkle manifest against a tree that is hashed anew for every changed document; all texts are made up."""

import hashlib

from starlathe.llm import manifest

SCHEMA = "doc_id long, source string, text string, leaf string"


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def climb(nodes, at=None):
    """The last node above ``nodes`` and the siblings passed on the way up from ``at``."""
    passed = []
    while len(nodes) > 1:
        if at is not None:
            start = at // 16 * 16
            passed += nodes[start:at] + nodes[at + 1:start + 16]
            at //= 16
        nodes = [sha("".join(nodes[i:i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], passed


def audit(docs, changed):
    """Of each document: subroot, root, proof, root with its changed leaf. ``docs`` is in the order of the tree."""
    sources = {}
    for doc_id, source, leaf in docs:
        sources.setdefault(source, []).append((doc_id, leaf))
    tops = [climb([leaf for _, leaf in own])[0] for own in sources.values()]
    root, found = climb(tops)[0], {}
    for place, own in enumerate(sources.values()):
        leaves = [leaf for _, leaf in own]
        for at, (doc_id, leaf) in enumerate(own):
            other = [*leaves[:at], changed.get(doc_id, leaf), *leaves[at + 1:]]
            folded = climb([*tops[:place], climb(other)[0], *tops[place + 1:]])[0]
            proof = sha("".join(climb(leaves, at)[1] + climb(tops, place)[1]))
            found[doc_id] = (leaf, tops[place], root, proof, folded, folded == root)
    return found


def test_changed_documents_do_not_fold_into_the_root(spark):
    docs = [(i, source, sha(f"{i}")) for source, ids in
            [(None, range(900, 917)), ("", [3]), ("a", range(1000, 1300)), ("b", range(40, 56)), ("é", [7, 8])] for i in ids]
    docs += [(5000 + i, f"s{i:02}", sha(f"s{i}")) for i in range(20)]
    docs.sort(key=lambda d: (d[1] is not None, (d[1] or "").encode(), d[0]))
    changed = {i: sha("changed") for i in (3, 7, 55, 900, 1000, 1299, 5004)}
    rows = [(i, source, leaf, changed.get(i, leaf), "extra") for i, source, leaf in docs]
    leaves = spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string, tree string")
    found = {r[0]: tuple(r[1:]) for r in manifest.audit(leaves).collect()}
    assert found == audit(docs, changed)
    assert {i for i, row in found.items() if not row[-1]} == set(changed)


def test_one_document_no_document_and_repeated_ids(spark):
    leaves = lambda rows: spark.createDataFrame(rows, "doc_id long, source string, leaf string, claimed string")
    one = manifest.audit(leaves([(None, None, "a" * 64, None)])).first()
    assert (one["root"], one["proof_sha256"], one["folded_root"], one["verified"]) == ("a" * 64, sha(""), None, False)
    assert manifest.audit(leaves([])).count() == 0
    same = manifest.audit(leaves([(1, "s", "b" * 64, "b" * 64)] * 3 + [(None, "s", "c" * 64, "c" * 64)])).collect()
    assert len(same) == 4 and all(r["verified"] and r["root"] == sha("c" * 64 + "b" * 192) for r in same)


def test_leaf_fields_are_told_apart(spark):
    row = spark.createDataFrame([(5, None, "é", "")], "doc_id long, source string, lang string, text string")
    assert row.select(manifest.leaf_digest("doc_id", "source", "lang", "text")).first()[0] == sha("1:5-2:é0:")
