"""Brute-force reference implementations for verifying the library's optimized algorithms."""

import random
import re
from collections.abc import Hashable, Iterable


def tokenize(text: str | None) -> set[str]:
    return set(re.findall(r"\w+", (text or "").lower()))


def key(text: str | None) -> str:
    return re.sub(r"\W", "", (text or "").lower())


def lcs_length(x: str, y: str) -> int:
    prev_row = [0] * (len(y) + 1)
    for a in x:
        row = [0]
        for column, b in enumerate(y):
            row.append(
                prev_row[column] + 1
                if a == b
                else max(row[column], prev_row[column + 1])
            )
        prev_row = row
    return prev_row[-1]


def score(a: str | None, b: str | None) -> float:
    left, right = tokenize(a), tokenize(b)
    if not left or not right:
        return 0.0
    shared = sorted(left & right)
    s, x, y = (
        " ".join(shared + sorted(rest)) for rest in ([], left - right, right - left)
    )
    return max(200 * lcs_length(p, q) / len(p + q) for p, q in ((s, x), (s, y), (x, y)))


def find_components(
    nodes: Iterable[Hashable], edges: Iterable[tuple]
) -> set[frozenset]:
    """Return the connected components of an undirected graph."""
    component_by_node = {node: frozenset([node]) for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            merged = component_by_node[a] | component_by_node[b]
            component_by_node.update(dict.fromkeys(merged, merged))
    return set(component_by_node.values())


def random_word(rng: random.Random, alphabet: str = "abcdefghiklmnoprstuvz") -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(4, 8)))


def generate_near_duplicates(seed: int, count: int) -> list[str]:
    """Generate Latin and Hangul questions, many of them a few random edits from an earlier one."""
    rng = random.Random(seed)
    questions = []
    while len(questions) < count:
        alphabet = rng.choice(
            ["abcdefgh", "abcdefghiklmnoprstuvz", "가나다라마바사아자차카타"]
        )
        if not questions or rng.random() < 0.3:
            words = [random_word(rng, alphabet) for _ in range(rng.randint(1, 5))]
            questions.append(" ".join(words))
            continue
        text = rng.choice(questions)
        for _ in range(rng.randint(0, 4)):
            position = rng.randint(0, len(text))
            replacement = rng.choice(
                ["", " ", rng.choice(alphabet), f" {random_word(rng, alphabet)} "]
            )
            text = (
                text[:position]
                + replacement
                + text[position + rng.choice([0, 1, 1, 5]) :]
            )
        questions.append(text)
    return questions
