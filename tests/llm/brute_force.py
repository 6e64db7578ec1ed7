"""Brute-force reference implementations that compute the expected result of each corpus query."""

import hashlib
import math
import re
import string
import zlib
from collections import Counter
from fractions import Fraction

import xxhash

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").translate(LOWER)


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def runs(sequence, length):
    return [
        tuple(sequence[start : start + length])
        for start in range(len(sequence) - length + 1)
    ]


def in_fold(doc_id, fold, n_folds):
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % n_folds == fold


def classify_url(url, rules):
    host, path = re.match(
        r"([^/?#]*)([^?#]*)", (url or "").partition("://")[2]
    ).groups()
    host = lower(host)
    matching_rules = [
        (rule_host + rule_path, action)
        for action, rule_host, rule_path in rules
        if f".{host}".endswith(f".{rule_host}") and path.startswith(rule_path)
    ]
    priority = {
        rule: (len(rule[0]), rule[1] == "block", rule[0]) for rule in matching_rules
    }
    return host, path, *max(matching_rules, key=priority.get, default=(None, "allow"))


def find_base_secrets(text):
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", f"(?ai){assignment_pattern}", 2, 8),
        ("access", "AKIA[A-Z0-9]+", 0, 16),
        ("hex", "[0-9a-f]+", 0, 32),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in detectors
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def tokenize(text):
    return [*words(lower(text)), None]


def compute_unigram_scores(docs):
    train_docs = (doc for doc in docs if not in_fold(doc["doc_id"], 1, 5))
    counts = Counter(token for doc in train_docs for token in tokenize(doc["text"]))
    total = counts.total()
    smoothed_total = total + 0.5 * (len(counts) + 1)
    for doc in docs:
        token_counts = [counts[token] for token in tokenize(doc["text"])]
        score = sum(
            math.log10((count + 0.5) / smoothed_total) for count in token_counts
        )
        is_held_out = in_fold(doc["doc_id"], 1, 5)
        yield doc["doc_id"], is_held_out, len(token_counts), sum(
            map(bool, token_counts)
        ), total, score


def fingerprint(text):
    tokens = words(lower(text))
    shingles = runs(tokens, min(3, len(tokens))) if tokens else []
    hashes = [
        f"{xxhash.xxh64(' '.join(shingle).encode(), 42).intdigest():064b}"
        for shingle in shingles
    ]
    bits = "".join(
        str(int(2 * bit_values.count("1") > len(hashes)))
        for bit_values in zip(*hashes, strict=True)
    )
    return int(bits or "0", 2)


def find_connected_components(nodes, is_adjacent):
    """Return the connected components of ``nodes`` under ``is_adjacent``, as frozensets."""
    unvisited, components = set(nodes), set()
    while unvisited:
        component = [unvisited.pop()]
        for node in component:
            neighbors = {other for other in unvisited if is_adjacent(node, other)}
            unvisited -= neighbors
            component.extend(neighbors)
        components.add(frozenset(component))
    return components


def find_near_duplicates(docs):
    fingerprints = [(doc["doc_id"], fingerprint(doc["text"])) for doc in docs]
    for cluster in find_connected_components(
        {simhash for _, simhash in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    ):
        members = [
            (doc_id, simhash) for doc_id, simhash in fingerprints if simhash in cluster
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        yield from (
            (doc_id, f"{simhash:016x}", min_doc_id) for doc_id, simhash in members
        )


def measure_contamination(docs, benchmark, ngram_size=13):
    def split_tokens(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))

    item_ids_by_ngram = {}
    for item in benchmark:
        tokens = split_tokens(item["text"])
        for ngram in runs(tokens, min(ngram_size, len(tokens))) if tokens else ():
            item_ids_by_ngram.setdefault(ngram, set()).add(item["item_id"])
    lengths = set(map(len, item_ids_by_ngram))
    for doc in docs:
        tokens = split_tokens(doc["text"])
        matched_positions = set()
        matched_ids = set()
        for length in lengths:
            for start, ngram in enumerate(runs(tokens, length)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[ngram]
        item_ids = sorted(map(str, matched_ids - {None}))
        is_contaminated = bool(matched_positions) and 20 * len(
            matched_positions
        ) >= len(tokens)
        yield doc["doc_id"], len(tokens), len(matched_positions), len(item_ids), sha256(
            ",".join(item_ids)
        ), is_contaminated


def compute_mixture_targets(docs):
    """Return the current and target word count for each source."""
    sizes = Counter()
    for doc in docs:
        sizes[doc["source"]] += len(words(doc["text"]))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    uncapped_weights = {
        source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)
    }
    remaining_budget, targets = Fraction(3, 2) * sizes.total(), {}
    while uncapped_weights:
        shares = {
            source: remaining_budget * weight / sum(uncapped_weights.values())
            for source, weight in uncapped_weights.items()
        }
        capped_targets = {
            source: 2 * sizes[source]
            for source in uncapped_weights
            if shares[source] > 2 * sizes[source]
        }
        targets |= capped_targets or shares
        remaining_budget -= sum(capped_targets.values())
        uncapped_weights = {
            source: weight
            for source, weight in uncapped_weights.items()
            if source not in targets
        }
    return {source: (sizes[source], float(targets[source])) for source in sizes}


def compute_quality_metrics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(runs(tokens, 3))
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(runs(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    return (
        len(tokens),
        sum(map(len, tokens)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(tokens) < 50 or 100 * len(repeated_positions) > 50 * len(tokens),
    )


def remove_duplicate_spans(docs, ngram_size):
    """Yield each document's ID with its words before and after span deduplication."""
    min_id_by_ngram = {}
    for doc in docs:
        for ngram in (
            runs(words(doc["text"]), ngram_size) if doc["doc_id"] is not None else ()
        ):
            min_id_by_ngram[ngram] = min(
                min_id_by_ngram.get(ngram, doc["doc_id"]), doc["doc_id"]
            )
    for doc in docs:
        tokens, removed_positions = words(doc["text"]), set()
        for start, ngram in (
            enumerate(runs(tokens, ngram_size)) if doc["doc_id"] is not None else ()
        ):
            if min_id_by_ngram[ngram] < doc["doc_id"]:
                removed_positions.update(range(start, start + ngram_size))
        yield doc["doc_id"], tokens, [
            token for i, token in enumerate(tokens) if i not in removed_positions
        ]
