"""Brute-force reference implementations of the operators."""

import hashlib
import re
from collections import Counter
from collections.abc import Hashable, Iterable, Mapping, Sequence
from itertools import combinations

Documents = Sequence[tuple[int, str | None]]


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_ngrams(tokens: Sequence, n: int) -> list[tuple]:
    return [tuple(tokens[start : start + n]) for start in range(len(tokens) - n + 1)]


def find_base_secrets(text: str | None) -> list[tuple[str, int, int]]:
    assignment_regex = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 12),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18),
        ("hex", re.compile("[0-9a-f]+"), 0, 16),
    ]
    secrets = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(secrets, key=lambda secret: secret[1])


def compute_text_statistics(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, characters in words, symbols, duplicate lines, and words in repeated 8-grams."""
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = get_ngrams(words, 8)
    counts = Counter(ngrams)
    repeated = {
        start + k
        for start, ngram in enumerate(ngrams)
        if counts[ngram] > 1
        for k in range(8)
    }
    symbol_count = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def compute_contamination(
    docs: Documents, benchmark_items: Documents, n: int = 10
) -> list[tuple]:
    """Return each document's ID, word count, contaminated word count and sorted matching item IDs."""

    def tokenize(text: str | None) -> list[str]:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowercased)

    ngram_index: dict[tuple, set[str]] = {}
    for item_id, text in benchmark_items:
        words = tokenize(text)
        for ngram in get_ngrams(words, min(n, len(words))) if words else []:
            ngram_index.setdefault(ngram, set()).add(
                "" if item_id is None else str(item_id)
            )
    ngram_sizes = {len(ngram) for ngram in ngram_index}
    results = []
    for doc_id, text in docs:
        words = tokenize(text)
        matched_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for start, ngram in enumerate(get_ngrams(words, size)):
                if ngram in ngram_index:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= ngram_index[ngram]
        results.append(
            (doc_id, len(words), len(matched_positions), sorted(matched_ids))
        )
    return results


def repeated_words(docs: Documents, n: int) -> dict[int, set[int]]:
    """Return, per document, the word positions in n-grams shared with a lower-ID document."""
    seen, duplicate_positions = set(), {}
    for doc_id, text in sorted(set(docs)):
        ngrams = get_ngrams(split_words(text), n)
        starts = [start for start, ngram in enumerate(ngrams) if ngram in seen]
        duplicate_positions[doc_id] = {start + k for start in starts for k in range(n)}
        seen.update(ngrams)
    return duplicate_positions


def find_repeated_bytes(docs: Documents, n: int) -> dict[int, set[int]]:
    """Return, per document, the byte offsets in `n`-byte substrings seen earlier in the corpus."""
    seen, duplicate_offsets = set(), {}
    for doc_id, text in sorted(set(docs)):
        data, duplicate_offsets[doc_id] = (text or "").encode(), set()
        for start in range(len(data) - n + 1):
            if data[start : start + n] in seen:
                duplicate_offsets[doc_id].update(range(start, start + n))
            seen.add(data[start : start + n])
    return duplicate_offsets


def positions_to_spans(positions: set[int]) -> list[tuple[int, int]]:
    """Merge consecutive `positions` into maximal end-exclusive spans."""
    starts = sorted(pos for pos in positions if pos - 1 not in positions)
    return list(
        zip(starts, sorted(pos + 1 for pos in positions if pos + 1 not in positions))
    )


def get_shingles(tokens: Sequence, n: int) -> frozenset:
    return frozenset(get_ngrams(tokens, min(n, len(tokens))) if tokens else [])


def find_similar_pairs(shingle_sets: Mapping[Hashable, frozenset]) -> list[tuple]:
    """Return all pairs of keys whose sets have a Jaccard similarity of at least 0.8."""
    return [
        (left, right)
        for (left, a), (right, b) in combinations(shingle_sets.items(), 2)
        if a and 9 * len(a & b) >= 4 * (len(a) + len(b))
    ]


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(members) for node, members in components.items()}


def compute_conversation_digests(turns: Iterable[tuple]) -> list[tuple]:
    """Return each conversation's ID, turn count and digest, and its assistant text length and digest."""
    conversations: dict[int | None, list] = {}
    for conv_id, turn, role, text in turns:
        conversations.setdefault(conv_id, []).append(
            (turn is None, turn, role or "", text or "")
        )
    results = []
    for conv_id, rows in conversations.items():
        transcript = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(rows))
        assistant_text = "".join(
            text for *_, role, text in sorted(rows) if role == "assistant"
        )
        results.append(
            (
                conv_id,
                len(rows),
                sha256(transcript),
                len(assistant_text),
                sha256(assistant_text),
            )
        )
    return results
