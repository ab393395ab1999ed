"""The Merkle manifest against a plain recomputation from every row's path."""

from hashlib import sha256

from pyspark.sql import functions as F

from areatiers.llm import merkle


def h(*parts):
    return sha256("".join(parts).encode()).hexdigest()


def plain_tree(leaves):
    """The root, and the siblings of every leaf from its own level upwards."""
    proofs, at, nodes = [[] for _ in leaves], list(range(len(leaves))), leaves
    while len(nodes) > 1:
        for i, place in enumerate(at):
            first = place // 16 * 16
            proofs[i].append((nodes[first:place], nodes[place + 1:first + 16]))
            at[i] = place // 16
        nodes = [h(*nodes[i:i + 16]) for i in range(0, len(nodes), 16)]
    return nodes[0], proofs


def leaf(row):
    return h(*["-" if v is None else f"{len(str(v).encode())}:{v}" for v in row])


def expected(rows, change):
    """{id: (leaf, subroot, root, proof, folded root)} of (id, group, text) rows."""
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    order = sorted(groups, key=lambda g: (g is not None, (g or "").encode()))
    trees = {g: plain_tree([leaf(r) for r in groups[g]]) for g in order}
    root, upper = plain_tree([trees[g][0] for g in order])
    out = []
    for g, above in zip(order, upper):
        for row, own in zip(groups[g], trees[g][1]):
            path = own + above
            folded = leaf(change(row))
            for left, right in path:
                folded = h(*left, folded, *right)
            out.append((row[0], leaf(row), trees[g][0], root, h(*[x for left, right in path for x in left + right]),
                        folded, folded == root))
    return sorted(out, key=str)


def check(spark, rows, **settings):
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string").withColumn("tree", F.lit("clash"))
    changed = F.when(F.col("doc_id") % 5 == 0, F.lower("text")).otherwise(F.col("text"))
    got = merkle.verify(docs.repartition(3), ["doc_id", "source", "text"], {"text": changed}, **settings)
    lower = lambda r: (*r[:2], r[2].lower() if r[2] and r[0] is not None and r[0] % 5 == 0 else r[2])
    assert sorted(map(tuple, got.collect()), key=str) == expected(rows, lower)


def test_every_row_of_uneven_groups(spark):
    rows = [(i, "large", f"Text {i}") for i in range(16 ** 3 + 18)] + [(-i, f"s{i % 40}", f"text {i}" if i % 3 else "Ä B") for i in range(1, 300)]
    check(spark, rows + [(9000, None, None), (9005, None, ""), (9010, "alone", "A")])


def test_odd_rows(spark, odd_rows):
    check(spark, [(i, None if (i or 0) % 3 == 0 else "s", t) for i, t in odd_rows])


def test_tables_of_one_row_and_none(spark, no_docs):
    check(spark, [(5, "s", "A")])
    assert merkle.verify(no_docs, ["doc_id", "text"], group_col="lang").count() == 0


def test_deep_trees(spark):
    """Small blocks, so that a few hundred rows need several passes, and a last block of one."""
    check(spark, [(i, f"s{i % 30 if i < 200 else 0}", f"T{i}") for i in range(698)], levels=1)
