"""Brute-force reference implementations of the operators, written for clarity rather than speed."""

import re
from collections import Counter
from collections.abc import Sequence
from itertools import combinations, groupby

from xxhash import xxh64_intdigest


def split_words(text: str | None) -> tuple[str, ...]:
    return tuple(re.findall(r"[^\x20\x09-\x0D]+", text or ""))


def mark_duplicates(
    sequences: dict[int, Sequence], window_size: int
) -> dict[int, list[bool]]:
    """Return a mask per document flagging each byte or word covered by a previously seen window."""
    seen, masks = set(), {}
    for doc_id, sequence in sorted(sequences.items()):
        masks[doc_id] = [False] * len(sequence)
        for start in range(len(sequence) - window_size + 1):
            if (window := sequence[start : start + window_size]) in seen:
                masks[doc_id][start : start + window_size] = [True] * window_size
            seen.add(window)
    return masks


def find_marked_spans(mask: list[bool]) -> list[tuple[int, int]]:
    runs = (
        list(indices)
        for is_marked, indices in groupby(range(len(mask)), mask.__getitem__)
        if is_marked
    )
    return [(indices[0], indices[-1] + 1) for indices in runs]


def drop_marked(sequence: Sequence, mask: list[bool]) -> list:
    return [element for element, is_marked in zip(sequence, mask) if not is_marked]


def fingerprint(text: str | None) -> int:
    words = split_words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxh64_intdigest(' '.join(shingle).encode(), 42):064b}"
        for shingle in shingles
    ]
    return int(
        "0" + "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes)),
        2,
    )


def find_components(fingerprints: dict[int, int], max_distance: int) -> dict[int, int]:
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for (left_id, left_hash), (right_id, right_hash) in combinations(
        fingerprints.items(), 2
    ):
        if (
            (left_hash ^ right_hash) % 2**64
        ).bit_count() <= max_distance and components[left_id] is not components[
            right_id
        ]:
            merged = components[left_id] | components[right_id]
            components.update(dict.fromkeys(merged, merged))
    return {doc_id: min(members) for doc_id, members in components.items()}


def tiles(pattern: list, text: list, min_match: int) -> list[tuple[int, int, int]]:
    pattern = [*pattern, None]
    text = [*text, None]
    matches = []
    while True:
        longest_match = (0, 0, 0)
        for pattern_start in range(len(pattern)):
            for text_start in range(len(text)):
                length = 0
                while (
                    pattern[pattern_start + length] is not None
                    and pattern[pattern_start + length] == text[text_start + length]
                ):
                    length += 1
                if length > longest_match[2]:
                    longest_match = (pattern_start, text_start, length)
        pattern_start, text_start, length = longest_match
        if length < min_match:
            return matches
        matches.append(longest_match)
        pattern[pattern_start : pattern_start + length] = text[
            text_start : text_start + length
        ] = [None] * length


def text_counts(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    windows = [words[start : start + 8] for start in range(len(words) - 7)]
    counts = Counter(windows)
    n_repeat_words = len(
        {
            start + offset
            for start, window in enumerate(windows)
            if counts[window] > 1
            for offset in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    base_failed = len(words) < 20 or 100 * n_repeat_words > 30 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        base_failed,
    )


def sure_secrets(text: str | None) -> list[tuple[str, int, int]]:
    text = text or ""
    assignment_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    findings = [
        ("assign", *match.span())
        for match in re.finditer(assignment_pattern, text)
        if len(match[2]) >= 12
    ]
    findings += [
        ("access", *match.span())
        for match in re.finditer("AKIA[A-Z0-9]+", text)
        if len(match[0]) >= 18
    ]
    findings += [
        ("hex", *match.span())
        for match in re.finditer("[0-9a-f]+", text)
        if len(match[0]) >= 16
    ]
    return sorted(findings, key=lambda finding: finding[1])
