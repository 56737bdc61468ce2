"""Naive reference implementations used to verify the corpus operators."""

import hashlib
import math
import re
import unicodedata
from collections import Counter
from collections.abc import Callable
from functools import cache
from itertools import combinations, pairwise

import pyarrow.parquet as pq
import tiktoken
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from speakerlake.llm.byte_pairs import SPLIT_PATTERN, read_ranks
from speakerlake.llm.pretokens import vocabulary_path

# Maximum run length to check. Longer repeated runs of lines are covered by runs of this length.
LONGEST_RUN = 50


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    tokens = words(re.sub("[A-Z]", lambda match: match[0].lower(), text or ""))
    return {
        tuple(tokens[i : i + width])
        for i in range(max(len(tokens) - width + 1, bool(tokens)))
    }


def connected_components(
    texts: dict[int, str | None], width: int, threshold_percent: int = 80
) -> list[tuple]:
    shingles = {doc_id: shingle_set(text, width) for doc_id, text in texts.items()}
    roots = {doc_id: doc_id for doc_id in shingles}
    for (a, shingles_a), (b, shingles_b) in combinations(shingles.items(), 2):
        min_size, max_size = sorted((len(shingles_a), len(shingles_b)))
        if (
            roots[a] != roots[b]
            and min_size
            and 100 * min_size >= threshold_percent * max_size
        ):
            overlap = len(shingles_a & shingles_b)
            if 100 * overlap >= threshold_percent * (min_size + max_size - overlap):
                min_root, max_root = sorted((roots[a], roots[b]))
                roots = {
                    doc_id: min_root if root == max_root else root
                    for doc_id, root in roots.items()
                }
    return [
        (doc_id, len(shingles[doc_id]), roots[doc_id], roots[doc_id] == doc_id)
        for doc_id in shingles
    ]


def removed_lines(
    texts: dict[int, str], min_lines: int, min_chars: int
) -> dict[int, list[int]]:
    """Return the line indices to remove per document, checking each run against all earlier runs."""
    seen, removed = set(), {}
    for doc_id, text in sorted(texts.items()):
        lines = [
            (n, line) for n, line in enumerate((text or "").split("\n")) if words(line)
        ]
        duplicate_indices = set()
        for start, end in combinations(range(len(lines) + 1), 2):
            if end - start > LONGEST_RUN:
                continue
            run = tuple(line for _, line in lines[start:end])
            if run in seen and (
                len(run) >= min_lines or len("".join(run)) >= min_chars
            ):
                duplicate_indices.update(range(lines[start][0], lines[end - 1][0] + 1))
            seen.add(run)
        removed[doc_id] = sorted(duplicate_indices)
    return removed


def apply_base_rules(text: str | None) -> tuple:
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    ngrams = [tuple(tokens[i : i + 8]) for i in range(len(tokens) - 7)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + k
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for k in range(8)
    }
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(tokens) < 20 or 100 * len(repeated_positions) > 30 * len(tokens)
    n_dup_lines = len(lines) - len(set(lines))
    return (
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        n_dup_lines,
        len(repeated_positions),
        failed,
    )


def text_statistics(text: str | None) -> dict[str, float]:
    def classify_char(character: str) -> str:
        category = unicodedata.category(character)
        class_names = {"L": "letter", "M": "letter", "N": "digit", "P": "punctuation"}
        char_class = (
            "upper" if category == "Lu" else class_names.get(category[0], "other")
        )
        return "symbol" if character in "#*$%&|<>" else char_class

    tokens = words(text)
    class_counts = Counter(map(classify_char, "".join(tokens)))
    n_words = max(len(tokens), 1)
    reported_classes = ("upper", "digit", "symbol", "punctuation", "other")
    return {
        "log_words": math.log1p(len(tokens)),
        "word_length": class_counts.total() / n_words,
        **{
            f"{name}_share": class_counts[name] / max(class_counts.total(), 1)
            for name in reported_classes
        },
        "distinct_share": len(set(tokens)) / n_words,
        "stutter_share": sum(a == b for a, b in pairwise(tokens)) / n_words,
        "repeat_share": apply_base_rules(text)[4] / n_words,
    }


def mixing_targets(
    sizes: dict, weights: dict, budget: float, max_copies: int = 3
) -> dict:
    capped: dict = {}
    while True:
        uncapped = {source: weights[source] for source in sizes if source not in capped}
        remaining = budget - sum(capped.values())
        targets = {
            source: remaining * weight / sum(uncapped.values())
            for source, weight in uncapped.items()
        }
        over_cap = [
            source
            for source, target in targets.items()
            if target > max_copies * sizes[source]
        ]
        if not over_cap:
            return capped | targets
        capped |= {source: max_copies * sizes[source] for source in over_cap}


def library_ids(name: str, texts: list[str | None]) -> list[list[int]]:
    return [_load_reference_tokenizer(name)(text or "") for text in texts]


@cache
def _load_reference_tokenizer(name: str) -> Callable[[str], list[int]]:
    if name.endswith(".tiktoken"):
        return rank_encoding(name).encode_ordinary
    if name.endswith(".model"):
        return SentencePieceProcessor(model_file=vocabulary_path(name)).encode
    tokenizer = Tokenizer.from_file(vocabulary_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@cache
def rank_encoding(name: str = "byte_bpe_50k.tiktoken") -> tiktoken.Encoding:
    ranks = read_ranks(vocabulary_path(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def packed(ids: list[int]) -> bytes:
    return b"".join(token_id.to_bytes(4, "little") for token_id in ids)


def phrase_counts(texts: list[str | None], max_words: int) -> Counter:
    counts = Counter()
    for text in texts:
        lowercased = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
        for tokens in map(words, re.split(r"[.,;:!?\x0A-\x0D]", lowercased)):
            for width in range(1, max_words + 1):
                counts.update(zip(*(tokens[offset:] for offset in range(width))))
    return counts


def collocations(
    rows: list[tuple], max_words=3, min_count=10, subsumed_percent=50, top_k=2000
) -> list[tuple]:
    """Return the top-ranked collocations per language from `(lang, text)` rows."""
    rows, results = [("und" if lang is None else lang, text) for lang, text in rows], []
    for lang in {lang for lang, _ in rows}:
        counts = phrase_counts(
            [text for row_lang, text in rows if row_lang == lang], max_words
        )
        n_words = sum(count for phrase, count in counts.items() if len(phrase) == 1)
        candidates = {
            phrase
            for phrase, count in counts.items()
            if len(phrase) > 1 and count >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase in candidates
            for start, end in combinations(range(len(phrase) + 1), 2)
            if end - start < len(phrase)
            and 100 * counts[phrase] >= subsumed_percent * counts[phrase[start:end]]
        }
        scored = []
        for phrase in candidates - subsumed:
            splits = [
                (k, counts[phrase[:k]], counts[phrase[k:]])
                for k in range(1, len(phrase))
            ]
            score, _, *part_counts = min(
                (10**6 * counts[phrase] ** 2 // (x * y), k, x, y) for k, x, y in splits
            )
            scored.append(
                (" ".join(phrase), counts[phrase], *part_counts, n_words, score)
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        results += [(lang, rank, *row) for rank, row in enumerate(scored[:top_k], 1)]
    return results


def sha256(*texts: str) -> str:
    return hashlib.sha256("".join(texts).encode()).hexdigest()


def merkle_leaf(doc: dict) -> str:
    values = (doc[name] for name in ("doc_id", "source", "lang", "n_chars", "text"))
    return sha256(
        *("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values)
    )


def merkle_tree(
    leaves: list[str], fan_out: int
) -> tuple[str, list[list[tuple[str, str]]]]:
    """Return the root and each leaf's inclusion proof: its left and right sibling digests per level."""
    level, proofs, positions = leaves, [[] for _ in leaves], range(len(leaves))
    while len(level) > 1:
        groups = [level[i : i + fan_out] for i in range(0, len(level), fan_out)]
        for proof, position in zip(proofs, positions):
            group, offset = groups[position // fan_out], position % fan_out
            proof.append(("".join(group[:offset]), "".join(group[offset + 1 :])))
        level, positions = [sha256(*group) for group in groups], [
            position // fan_out for position in positions
        ]
    return level[0], proofs


def merkle_proofs(docs: list[dict], fan_out: int = 2) -> list[tuple]:
    """Return `(document, leaf, subroot, root, proof)` for each document."""
    subtrees = []
    for lang in sorted(
        {d["lang"] for d in docs}, key=lambda v: (v is not None, v or "")
    ):
        doc_leaves = [(d, merkle_leaf(d)) for d in docs if d["lang"] == lang]
        doc_leaves.sort(
            key=lambda pair: (
                pair[0]["doc_id"] is not None,
                pair[0]["doc_id"] or 0,
                pair[1],
            )
        )
        subtrees.append(
            (doc_leaves, *merkle_tree([leaf for _, leaf in doc_leaves], fan_out))
        )
    root, subroot_proofs = merkle_tree([subroot for _, subroot, _ in subtrees], fan_out)
    return [
        (doc, leaf, subroot, root, leaf_proof + subroot_proof)
        for (doc_leaves, subroot, leaf_proofs), subroot_proof in zip(
            subtrees, subroot_proofs
        )
        for (doc, leaf), leaf_proof in zip(doc_leaves, leaf_proofs)
    ]


def merkle_root_from_proof(digest: str, proof: list[tuple[str, str]]) -> str:
    for left_siblings, right_siblings in proof:
        digest = sha256(left_siblings, digest, right_siblings)
    return digest
