"""A plain Merkle manifest of a few rows, to compare with."""

from __future__ import annotations

import hashlib


def h(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def framed(value: object) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def leaf(row: dict, fields: tuple[str, ...]) -> str:
    return h(*[framed(row[field]) for field in fields])


def tree(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root of some nodes, and each one's siblings before and after it, level by level."""
    paths, members = [[] for _ in nodes], [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = [range(i, min(i + 8, len(nodes))) for i in range(0, len(nodes), 8)]
        for run in runs:
            for i in run:
                rest = "".join(nodes[run[0]:i]), "".join(nodes[i + 1:run[-1] + 1])
                for member in members[i]:
                    paths[member].append(rest)
        members = [[m for i in run for m in members[i]] for run in runs]
        nodes = [h(*[nodes[i] for i in run]) for run in runs]
    return nodes[0], paths


def manifest(rows: list[dict], fields: tuple[str, ...], group: str, order: str) -> list[dict]:
    names = sorted({row[group] for row in rows}, key=lambda name: (name is not None, (name or "").encode()))
    groups = {name: sorted((row for row in rows if row[group] == name), key=lambda row: row[order]) for name in names}
    trees = {name: tree([leaf(row, fields) for row in some]) for name, some in groups.items()}
    root, upper = tree([trees[name][0] for name in names])
    return [row | {"leaf": leaf(row, fields), "subroot": trees[name][0], "root": root, "path": path + above}
            for name, above in zip(names, upper, strict=True)
            for row, path in zip(groups[name], trees[name][1], strict=True)]


def fold(path: list[tuple[str, str]], node: str) -> str:
    for before, after in path:
        node = h(before, node, after)
    return node
