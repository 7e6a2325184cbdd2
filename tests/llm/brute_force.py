"""Brute-force reference implementations of the operators. Each takes distinct (doc_id, text) rows in corpus order."""

import re
from itertools import combinations
from os.path import commonprefix

from tests.llm.samples import lower, split_words


def repeated_items(sequences, window):
    """Return a boolean mask per sequence, marking items covered by a previously seen window."""
    seen, masks = set(), []
    for items in sequences:
        mask = [False] * len(items)
        for start in range(len(items) - window + 1):
            if (ngram := items[start : start + window]) in seen:
                mask[start : start + window] = [True] * window
            seen.add(ngram)
        masks.append(mask)
    return masks


def without_repeated_bytes(rows, window):
    """Map each row to (byte count, removed byte count, removed span count, remaining bytes)."""
    texts = [(text or "").encode() for _, text in rows]
    results = {}
    for row, text, mask in zip(rows, texts, repeated_items(texts, window)):
        n_spans = sum(
            current and not previous for previous, current in zip([False, *mask], mask)
        )
        results[row] = (
            len(text),
            sum(mask),
            n_spans,
            bytes(byte for byte, removed in zip(text, mask) if not removed),
        )
    return results


def without_repeated_words(rows, window):
    """Map each row to (word count, removed word count, remaining words joined by spaces)."""
    texts = [tuple(split_words(text)) for _, text in rows]
    return {
        row: (
            len(words),
            sum(mask),
            " ".join(word for word, removed in zip(words, mask) if not removed),
        )
        for row, words, mask in zip(rows, texts, repeated_items(texts, window))
    }


def near_duplicate_groups(rows):
    """Map each row to (shingle count, doc_id of its group's first row, whether it is that first row)."""
    texts = [split_words(lower(text)) for _, text in rows]
    shingles = [
        (
            {tuple(words[i : i + 5]) for i in range(max(len(words) - 4, 1))}
            if words
            else set()
        )
        for words in texts
    ]
    groups = list(range(len(rows)))
    for (left_index, left), (right_index, right) in combinations(
        enumerate(shingles), 2
    ):
        if (overlap := len(left & right)) and 100 * overlap >= 75 * (
            len(left) + len(right) - overlap
        ):
            merged = {groups[left_index], groups[right_index]}
            groups = [min(merged) if group in merged else group for group in groups]
    return {
        row: (len(shingles[i]), rows[groups[i]][0], groups[i] == i)
        for i, row in enumerate(rows)
    }


def edit_distance(left, right):
    costs = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        prev_costs, costs = costs, [i]
        for j, right_char in enumerate(right):
            costs.append(
                min(
                    prev_costs[j] + (left_char != right_char),
                    prev_costs[j + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return costs[-1]


def is_within_edit_distance(left, right, max_edits):
    """Check the edit distance bound by trying substitution, deletion and insertion at the first mismatch."""
    if abs(len(left) - len(right)) > max_edits:
        return False
    prefix_len = len(commonprefix([left, right]))
    if prefix_len in (len(left), len(right)):
        return True
    skips = [(1, 1), (1, 0), (0, 1)] if max_edits else []
    return any(
        is_within_edit_distance(
            left[prefix_len + i :], right[prefix_len + j :], max_edits - 1
        )
        for i, j in skips
    )


def without_repeated_lines(rows, max_edits, min_length):
    """Map each row to (line count, removed line count, remaining text)."""
    seen_long_lines = []
    seen_short_lines = set()
    results = {}
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        retained_lines = []
        for line in lines:
            if len(line) < min_length:
                is_duplicate = line in seen_short_lines and bool(line.strip())
                seen_short_lines.add(line)
            else:
                is_duplicate = any(
                    is_within_edit_distance(line, other, max_edits)
                    for other in seen_long_lines
                )
                seen_long_lines.append(line)
            if not is_duplicate:
                retained_lines.append(line)
        results[doc_id, text] = (
            len(lines),
            len(lines) - len(retained_lines),
            text and "\n".join(retained_lines),
        )
    return results


def extract_terms(text):
    return tuple(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text)))


def contamination(rows, items):
    """Map each row to (word count, matched word count, matched benchmark item IDs, contamination flag)."""
    ngram_index, results = {}, {}
    for item_id, text in items:
        terms = extract_terms(text)
        for start in range(max(len(terms) - 12, 1) if terms else 0):
            ngram_index.setdefault(terms[start : start + 13], set()).add(item_id)
    lengths = set(map(len, ngram_index))
    for row in rows:
        terms = extract_terms(row[1])
        hits = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(terms) - length + 1):
                if ids := ngram_index.get(terms[start : start + length]):
                    hits.update(range(start, start + length))
                    matched_ids |= ids
        results[row] = (
            len(terms),
            len(hits),
            sorted(map(str, matched_ids - {None})),
            bool(hits) and 20 * len(hits) >= len(terms),
        )
    return results
