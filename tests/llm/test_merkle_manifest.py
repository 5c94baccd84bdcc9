"""The dataset manifest against a plain recursive version."""

import hashlib
import zlib
from collections import defaultdict

import pytest

from zonepulse.llm import merkle_manifest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, digest string, lo long"


def h(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row, text):
    doc_id, _, lang, source, n_chars = row[:5]
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in (doc_id, source, lang, n_chars, text)])


def tree(nodes):
    """(root, siblings of each leaf level by level) of digests in order."""
    paths, at = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for i, a in enumerate(at):
            run = a - a % 3
            paths[i].append((nodes[run:a], nodes[a + 1:run + 3]))
        nodes = [h(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
        at = [a // 3 for a in at]
    return nodes[0] if nodes else None, paths


def expected(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row[3]].append(row)
    names = sorted(groups, key=lambda s: (s is not None, (s or "").encode()))
    trees = {s: tree([leaf(r, r[1]) for r in sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1])))]) for s in names}
    root, above = tree([trees[s][0] for s in names])
    out = []
    for s, top in zip(names, above):
        for row, path in zip(sorted(groups[s], key=lambda r: (r[0] is not None, r[0] or 0, leaf(r, r[1]))), trees[s][1]):
            path = path + top
            changed = row[1]
            if row[0] is not None and changed is not None and zlib.crc32(str(row[0]).encode()) % 2 == 0:
                changed = changed.replace("\n", "")
            now = leaf(row, changed)
            for before, after in path:
                now = h(*before, now, *after)
            out.append((row[0], leaf(row, row[1]), trees[s][0], root, h(*[d for b, a in path for d in b + a]), now, now == root))
    return out


@pytest.mark.parametrize("case", ["mixed", "one", "empty"])
def test_proofs_equal_the_recursive_version(spark, tmp_path, case):
    rows = [(i * 3, f"text {i}\nend" if i % 4 else "ü" * i, "de", "large", i, "x", 1) for i in range(95)]
    rows += [(1, None, None, None, None, None, None), (1, None, None, None, None, None, None), (None, "a\nb", "en", None, 3, None, None)]
    rows += [(7, "alone\n" * 2000, "en", "Ä", 5, None, None), (8, "", "", "", 0, None, None), (8, "b", "", "", 1, None, None)]
    rows = {"mixed": rows, "one": rows[:1], "empty": []}[case]
    spark.createDataFrame(rows, SCHEMA).repartition(5).write.parquet(f"{tmp_path}/documents.parquet")
    found = merkle_manifest.document_proofs(spark, str(tmp_path)).collect()
    assert sorted(map(repr, map(tuple, found))) == sorted(map(repr, expected(rows)))
    assert {r["verified"] for r in found} == {"mixed": {True, False}, "one": {True}, "empty": set()}[case]
