"""Brute-force, in-memory reference implementations of the corpus operators."""

import re
from collections.abc import Iterable
from itertools import combinations

import numpy as np


def find_connected_components(vertices: Iterable, edges: Iterable[tuple]) -> dict:
    components = {vertex: {vertex} for vertex in vertices}
    for src, dst in edges:
        if components[src] is not components[dst]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return {vertex: min(component) for vertex, component in components.items()}


def shingles(text: str | None, width: int) -> set:
    lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowercased)
    return {
        tuple(words[i : i + width]) for i in range(max(len(words) - width, 0) + 1)
    } - {()}


def near_duplicates(texts: dict[int, str | None], width: int) -> list[tuple]:
    shingle_sets = {doc_id: shingles(text, width) for doc_id, text in texts.items()}
    edges = [
        (left_id, right_id)
        for (left_id, left), (right_id, right) in combinations(shingle_sets.items(), 2)
        if left and 100 * len(left & right) >= 80 * len(left | right)
    ]
    keep_ids = find_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), keep_id, doc_id == keep_id)
        for doc_id, keep_id in keep_ids.items()
    ]


def embedding_duplicates(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors.astype(float) / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = unit_vectors @ unit_vectors.T >= 0.9
    keep_ids = find_connected_components(
        range(len(unit_vectors)), np.argwhere(adjacency).tolist()
    )
    return [
        (vec_id, adjacency[vec_id].sum() - 1, keep_id, vec_id == keep_id)
        for vec_id, keep_id in keep_ids.items()
    ]
