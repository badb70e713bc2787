"""Brute-force reference implementations of the operators, over (id, text or vector) rows."""

import hashlib
import math
import re
from collections import Counter
from itertools import combinations

import numpy as np
import xxhash

WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def sha256(data: bytes | str) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def min_component_ids(ids: list, edges: list[tuple[int, int]]) -> list:
    """Return the smallest ID in each node's connected component. Edges are index pairs in `ids`."""
    components = [{index} for index in range(len(ids))]
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            for index in merged:
                components[index] = merged
    return [
        min((ids[i] for i in component if ids[i] is not None), default=None)
        for component in components
    ]


def simhash_fingerprint(text: str | None) -> int:
    words = re.findall(
        WORD_PATTERN, re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    )
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [
        xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def simhash_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [doc_id for doc_id, _ in rows]
    fingerprints = [simhash_fingerprint(text) for _, text in rows]
    pairs = combinations(range(len(rows)), 2)
    edges = [
        (a, b) for a, b in pairs if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2
    ]
    return list(zip(ids, fingerprints, min_component_ids(ids, edges)))


def best_window(text: str | None, item: str | None) -> tuple[float, int]:
    """Return (weighted Jaccard similarity, start index) of the first best item-sized window."""

    def compute_shingle_weights(words: list[str]) -> Counter:
        weights = Counter()
        for i in range(max(len(words) - 4, 1)):
            weights[tuple(words[i : i + 5])] += len("".join(words[i : i + 5]))
        return weights

    words, item_words = (
        re.findall(r"[^\W_]+", (source or "").lower()) for source in (text, item)
    )
    if not words or not item_words:
        return 0, 0
    starts = range(max(len(words) - max(len(item_words), 5), 0) + 1)
    target = compute_shingle_weights(item_words)
    windows = [
        compute_shingle_weights(words[i : i + max(len(item_words), 5)]) for i in starts
    ]
    scores = [
        (window & target).total() / (window | target).total() for window in windows
    ]
    return max(scores), scores.index(max(scores))


def best_span(text: str, item: str) -> tuple[float, int, int]:
    """Return (similarity, start index, length) of the first best span of at least five words."""

    def extract_shingles(source: str) -> list[tuple]:
        words = re.findall(r"[^\W_]+", source.lower())
        return [tuple(words[i : i + 5]) for i in range(len(words) - 4)]

    target = Counter(
        {
            shingle: n * len("".join(shingle))
            for shingle, n in Counter(extract_shingles(item)).items()
        }
    )
    text_shingles = extract_shingles(text)
    best = (0, 0, 0)
    for start in range(len(text_shingles)):
        span = Counter()
        for length, shingle in enumerate(text_shingles[start:], 5):
            span[shingle] += len("".join(shingle))
            if (score := (span & target).total() / (span | target).total()) > best[0]:
                best = score, start, length
    return best


def cosine_edges(vectors: list) -> list[tuple[int, int]]:
    def is_valid(vector) -> bool:
        return (
            bool(vector)
            and all(x is not None and math.isfinite(x) for x in vector)
            and any(vector)
        )

    edges = []
    for dim in {len(vector) for vector in filter(is_valid, vectors)}:
        indices = [
            i
            for i, vector in enumerate(vectors)
            if is_valid(vector) and len(vector) == dim
        ]
        matrix = np.array([vectors[i] for i in indices], np.float32).astype(np.float64)
        norms = np.linalg.norm(matrix, axis=1)
        is_similar = np.triu(matrix @ matrix.T / np.outer(norms, norms) >= 0.9, 1)
        edges += [(indices[a], indices[b]) for a, b in np.argwhere(is_similar)]
    return edges


def embedding_clusters(rows: list[tuple]) -> list[tuple]:
    ids = [vec_id for vec_id, _ in rows]
    edges = cosine_edges([vector for _, vector in rows])
    degrees = Counter(node for edge in edges for node in edge)
    return [
        (vec_id, degrees[index], component, vec_id is not None and vec_id == component)
        for index, (vec_id, component) in enumerate(
            zip(ids, min_component_ids(ids, edges))
        )
    ]


def _extract_digits(text: str) -> list[int]:
    return [int(character) for character in text if character.isdigit()]


def _is_card_number(text: str) -> bool:
    digits = _extract_digits(text)[::-1]
    luhn_sum = sum(digits[::2]) + sum(
        sum(divmod(2 * digit, 10)) for digit in digits[1::2]
    )
    return 16 <= len(digits) <= 19 and luhn_sum % 10 == 0


def _find_spans(text: str | None, detectors: dict) -> list[tuple]:
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in detectors.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match)
    ]


def find_pii_spans(text: str | None) -> list[tuple]:
    detectors = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match[0].split("."))) <= 255,
        ),
        "card": (r"[0-9]([\x20-]?[0-9])+", lambda match: _is_card_number(match[0])),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(_extract_digits(match[0])) <= 15,
        ),
    }
    return _find_spans(text, detectors)


def secret_spans(text: str | None) -> list[tuple]:
    key_pattern = "password|passwd|secret|token|api_?key"
    detectors = {
        "assign": (
            rf"""(?ai)({key_pattern})["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
            lambda match: len(match[2]) >= 12,
        ),
        "access": ("AKIA[A-Z0-9]+", lambda match: len(match[0]) >= 18),
        "hex": ("[0-9a-f]+", lambda match: len(match[0]) >= 16),
    }
    return sorted(_find_spans(text, detectors), key=lambda span: span[1])


def _nulls_last_key(doc_id: int | None) -> float:
    return math.inf if doc_id is None else doc_id


def remove_duplicate_passages(rows: list[tuple], window: int = 50) -> list[tuple]:
    """Return (id, word count, removed word count, deduplicated text) for each row."""
    docs = [
        (doc_id, tuple(re.findall(WORD_PATTERN, text or ""))) for doc_id, text in rows
    ]
    first_seen, results = {}, []
    for doc_id, words in sorted(docs, key=lambda doc: _nulls_last_key(doc[0])):
        removed = np.zeros(len(words), bool)
        for i in range(len(words) - window + 1):
            if first_seen.setdefault(
                words[i : i + window], _nulls_last_key(doc_id)
            ) < _nulls_last_key(doc_id):
                removed[i : i + window] = True
        deduplicated = " ".join(
            word for word, is_removed in zip(words, removed) if not is_removed
        )
        results.append((doc_id, len(words), int(removed.sum()), deduplicated))
    return results


def remove_duplicate_bytes(rows: list[tuple], length: int = 100) -> list[tuple]:
    """Return (id, byte count, removed byte count, removed span count, remaining bytes) per row."""
    docs = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_seen = {}
    results = []
    for doc_id, data in docs:
        for i in range(len(data) - length + 1):
            position = _nulls_last_key(doc_id), i
            first_seen[data[i : i + length]] = min(
                first_seen.get(data[i : i + length], position), position
            )
    for doc_id, data in docs:
        removed = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if first_seen[data[i : i + length]] < (_nulls_last_key(doc_id), i):
                removed[i : i + length] = b"\x01" * length
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removed) if not is_removed
        )
        results.append(
            (
                doc_id,
                len(data),
                sum(removed),
                len(re.findall(b"\x01+", removed)),
                deduplicated,
            )
        )
    return results
