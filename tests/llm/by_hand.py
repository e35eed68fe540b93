"""Pure Python reference implementations of the operators, written for clarity rather than speed."""

import functools
import hashlib
import re
from collections import Counter, defaultdict
from itertools import pairwise

from tests.llm.corpus import lower_ascii, split_words


def get_shingles(text: str | None, n_words: int) -> set[tuple]:
    words = split_words(lower_ascii(text or ""))
    return {
        tuple(words[start : start + n_words])
        for start in range(max(len(words) - n_words + 1, 1))
    } - {()}


def find_similar_pairs(sets: list[set], min_percent: int) -> dict[tuple[int, int], int]:
    """Return the intersection size for each index pair whose Jaccard similarity is at least `min_percent`."""
    inverted_index, pairs = defaultdict(list), {}
    for i, shingles in enumerate(sets):
        for j, n_shared in Counter(
            j for shingle in shingles for j in inverted_index[shingle]
        ).items():
            if 100 * n_shared >= min_percent * (
                len(shingles) + len(sets[j]) - n_shared
            ):
                pairs[j, i] = n_shared
        for shingle in shingles:
            inverted_index[shingle].append(i)
    return pairs


def partition(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components |= dict.fromkeys(merged, merged)
    return components


def find_similar_groups(rows, n_words: int, min_percent: int) -> list[tuple]:
    """Return `n_shingles` and `component_id` for each row by comparing all pairs that share a shingle."""
    sets = [get_shingles(row[1], n_words) for row in rows]
    components = partition(range(len(rows)), find_similar_pairs(sets, min_percent))
    return [
        (len(sets[i]), min({rows[j][0] for j in components[i]} - {None}, default=None))
        for i in range(len(rows))
    ]


def nulls_first(values) -> list[tuple]:
    return [(value is not None, value) for value in values]


def repair(rows) -> dict:
    """Return the repair summary for one conversation's (turn, role, text) rows, using an exhaustive edit search."""
    rows, defects = sorted(rows, key=nulls_first), []
    for index, (_, role, text) in enumerate(rows):
        words = split_words(text)
        is_duplicate = (role, text) in [row[1:] for row in rows[:index]]
        is_truncated = words and words[-1][-1] not in ".!?"
        defects.append(
            "blank"
            if not words
            else "duplicate" if is_duplicate else "truncated" if is_truncated else ""
        )

    @functools.cache
    def find_min_cost_repair(index, prefix):
        prefix = prefix.replace("uaua", "ua")
        if not re.fullmatch("s?(ua)*u?", prefix):
            return None
        candidates = (
            [(0, "", ())]
            if index == len(rows) and re.fullmatch("(s?(ua)+)?", prefix)
            else []
        )
        for inserted in (
            [],
            ["user"],
            ["assistant"],
            ["user", "assistant"],
            ["assistant", "user"],
        ):
            messages = [(role, "") for role in inserted]
            transitions = [(0, "", messages)] if inserted else []
            if index < len(rows):
                _, role, text = rows[index]
                transitions, penalty = [(2, "D", messages)], 5 * (
                    defects[index] == "truncated"
                )
                if defects[index] in ("", "truncated"):
                    transitions.append((penalty, "K", [*messages, (role, text)]))
                    transitions += [
                        (1 + penalty, "R", [*messages, (new_role, text)])
                        for new_role in ("user", "assistant")
                    ]
            for cost, edit, messages in transitions:
                next_prefix = prefix + "".join((role or "?")[0] for role, _ in messages)
                empty_suffix = (
                    (0, "", ()) if re.fullmatch("(s?(ua)+)?", next_prefix) else None
                )
                if suffix := (
                    find_min_cost_repair(index + 1, next_prefix)
                    if edit
                    else empty_suffix
                ):
                    audit = "I" * len(inserted) + edit + suffix[1]
                    candidates.append(
                        (
                            5 * len(inserted) + cost + suffix[0],
                            audit,
                            (*messages, *suffix[2]),
                        )
                    )
        return min(candidates, default=None)

    cost, audit, messages = find_min_cost_repair(0, "")
    turns = {turn for turn, _, _ in rows} - {None}
    role_initials = [(role or "?")[0] for _, role, _ in rows]
    return {
        "gaps": max(turns) - min(turns) + 1 - len(turns) if turns else 0,
        **{
            defect: defects.count(defect)
            for defect in ("blank", "duplicate", "truncated")
        },
        "illegal": sum(
            a + b not in ("su", "ua", "au") for a, b in pairwise(role_initials)
        ),
        "cost": cost,
        "audit": audit,
        "repaired_sha256": hashlib.sha256(
            "\n".join(f"{role}:{text}" for role, text in messages).encode()
        ).hexdigest(),
    }


def find_word_neighbors(words) -> dict[str, set[str]]:
    """Find each word's neighbors at edit distance 1 by grouping on patterns with one wildcard at or between letters."""
    words_by_pattern = defaultdict(set)
    neighbors = {word: set() for word in words}
    for word in words:
        for i in range(len(word) + 1):
            words_by_pattern[word[:i], word[i:]].add(word)
            words_by_pattern[word[:i], word[i + 1 :]].add(word)
    for group in words_by_pattern.values():
        for word in group:
            neighbors[word] |= group - {word}
    return neighbors


def expected_variants(counts: dict[str, int]) -> list[dict]:
    neighbors = find_word_neighbors(counts)
    top_neighbor = {
        word: min(neighbors[word], key=lambda w: (-counts[w], w), default=None)
        for word in counts
    }
    forms = {
        word: neighbor
        for word, neighbor in top_neighbor.items()
        if counts.get(neighbor, 0) >= 2 * counts[word]
    }

    def find_root(word):
        return find_root(forms[word]) if word in forms else word

    return [
        {"word": word, "form": forms.get(word), "root": find_root(word), "n": count}
        | {"n_near": len(neighbors[word]), "form_n": counts.get(forms.get(word))}
        for word, count in counts.items()
    ]
