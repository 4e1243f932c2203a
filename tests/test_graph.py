"""Scaffold components against a union-find over the same edges."""

from gtrack import schemas as S
from gtrack.operators.graph import scaffold_link_components
from gtrack.plans.components import connected_components


def test_components_and_degrees(spark):
    names = S.column_names(S.ALIGNMENTS)
    links = [("a", "b", 3), ("b", "c", 4), ("d", "e", 3), ("e", "f", 2), ("g", "h", 5)]
    rows = []
    for x, y, n in links:
        for i in range(n):
            d = dict.fromkeys(names)
            d.update(read_name=f"{x}{y}{i}", contig=x, mate_contig=y, flag=1, start=0, end=1)
            rows.append(tuple(d[k] for k in names))
            rows.append(tuple(d[k] for k in names))  # a repeated record links once
    got = {r.contig: (r.component, r.links) for r in scaffold_link_components(spark.createDataFrame(rows, S.ALIGNMENTS)).collect()}
    assert got == {"a": ("a", 1), "b": ("a", 2), "c": ("a", 1), "d": ("d", 1), "e": ("d", 1), "g": ("g", 1), "h": ("g", 1)}


def test_a_long_chain_is_one_component(spark):
    names = [f"c{i:04d}" for i in range(151)]
    order = names[::2] + names[1::2][::-1]
    edges = spark.createDataFrame([*zip(order, order[1:]), ("x", "y"), ("y", "x"), ("z", "z"), ("q", None)], "a string, b string")
    got = {r.vertex: r.component for r in connected_components(edges).collect()}
    assert got == {**dict.fromkeys(names, "c0000"), "x": "x", "y": "x"}


def test_no_edges_give_no_components(spark):
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
