"""Synthetic corpus helpers and pure-Python reference implementations for the operator tests."""

import re

from fallowkeep.sources.tables import create_small_df

DOCUMENT_SCHEMA = "doc_id bigint, text string, source string"


def create_df(spark, rows, schema):
    return create_small_df(spark, rows, schema).coalesce(3)


def split(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_random_words(rng, count):
    """Return ``count`` random words from a vocabulary large enough that duplicates are rare."""
    return [f"w{rng.randrange(10**7)}" for _ in range(count)]


def replace_random_words(rng, words, num_replacements):
    """Return a copy of ``words`` with ``num_replacements`` of them replaced at random."""
    indices = set(rng.sample(range(len(words)), num_replacements))
    return [
        generate_random_words(rng, 1)[0] if i in indices else word
        for i, word in enumerate(words)
    ]


def find_components_brute_force(items, is_linked):
    """Map each id in ``items`` to its degree and the minimum id in its connected component."""
    neighbors = {
        a: [b for b in items if a != b and is_linked(items[a], items[b])] for a in items
    }
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (node := stack.pop()) not in component_ids:
                component_ids[node] = start
                stack += neighbors[node]
    return {id_: (len(neighbors[id_]), component_ids[id_]) for id_ in items}
