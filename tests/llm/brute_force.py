"""Reference implementations of the operators in plain Python, written for clarity rather than speed."""

import base64
import math
import os
import re
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise

import tiktoken
import xxhash
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower(text):
    return (text or "").encode().lower().decode()


def windows(items, width):
    return [
        tuple(items[start : start + width]) for start in range(len(items) - width + 1)
    ]


def simhash(text, width=3):
    tokens = words(lower(text))
    shingles = windows(tokens, min(width, len(tokens))) if tokens else []
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def components(nodes, is_adjacent):
    """Map each node to the smallest node in its connected component."""
    roots = {}
    for root in sorted(nodes):
        stack = [] if root in roots else [root]
        while stack:
            node = stack.pop()
            roots[node] = root
            neighbours = [
                other
                for other in nodes
                if other not in roots and is_adjacent(node, other)
            ]
            roots |= dict.fromkeys(neighbours, root)
            stack += neighbours
    return roots


def hamming_components(fingerprints, radius=3):
    return components(
        set(fingerprints), lambda a, b: ((a ^ b) % 2**64).bit_count() <= radius
    )


@cache
def tokenizer(name):
    hf_tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    hf_tokenizer.encode_special_tokens = True
    return hf_tokenizer


def token_ids(name, text):
    return [*tokenizer(name).encode(text or "", add_special_tokens=False).ids, 0]


@cache
def subword_encoder(name):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as lines:
        ranks = {
            base64.b64decode(piece): int(rank)
            for piece, rank in map(bytes.split, lines)
        }
    split_pattern = r" ?\p{L}+| ?\p{N}+| ?[^ \p{L}\p{N}]+"
    return tiktoken.Encoding(
        name, pat_str=split_pattern, mergeable_ranks=ranks, special_tokens={}
    )


def subword_ids(name, text):
    encoder = subword_encoder(name)
    return [
        *(
            token_id
            for word in words(lower(text))
            for token_id in encoder.encode_ordinary(f" {word}")
        ),
        encoder.n_vocab,
    ]


def find_secret_spans(text):
    """Return ``(kind, start, end)`` for each match of the three base secret patterns."""
    assignment = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assignment, 2, 12),
        ("access", "AKIA[A-Z0-9]+", 0, 18),
        ("hex", "[0-9a-f]+", 0, 16),
    ]
    spans = [
        (kind, *match.span())
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def text_statistics(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    counts = Counter(windows(tokens, 3))
    repeated = {
        start + offset
        for start, ngram in enumerate(windows(tokens, 3))
        if counts[ngram] > 1
        for offset in range(3)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(tokens),
        sum(map(len, tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    )


def benchmark_overlap(text, items, width=13):
    """Return the word count, the positions of matched words, and the sorted ids of the matching benchmark items."""

    def tokenize(value):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(value))

    tokens = tokenize(text)
    hit_positions = set()
    item_ids = set()
    for item_id, item in items:
        size = min(width, len(tokenize(item)))
        item_ngrams = set(windows(tokenize(item), size)) if size else set()
        for start, ngram in enumerate(windows(tokens, size)):
            if ngram in item_ngrams:
                hit_positions |= set(range(start, start + size))
                item_ids |= {str(item_id)} - {"None"}
    return len(tokens), hit_positions, sorted(item_ids)


def remove_duplicate_spans(texts, width):
    counts = Counter(ngram for text in texts for ngram in windows(words(text), width))
    deduplicated = []
    for tokens in map(words, texts):
        starts = [
            start
            for start, ngram in enumerate(windows(tokens, width))
            if counts[ngram] > 1
        ]
        duplicate_positions = {
            start + offset for start in starts for offset in range(width)
        }
        deduplicated.append(
            [
                word
                for position, word in enumerate(tokens)
                if position not in duplicate_positions
            ]
        )
    return deduplicated


def unigram_scores(texts, training_texts):
    """Return each text's token count, in-vocabulary token count, total training token count and log10 probability."""

    def tokenize(text):
        return [*words(lower(text)), None]

    counts = Counter(token for text in training_texts for token in tokenize(text))
    total = counts.total() + len(counts) + 1
    return [
        (
            len(freqs),
            sum(n > 0 for n in freqs),
            counts.total(),
            sum(math.log10((n + 1) / total) for n in freqs),
        )
        for freqs in ([counts[token] for token in tokenize(text)] for text in texts)
    ]


@cache
def piece_model(name):
    return SentencePieceProcessor(
        model_file=os.path.join(os.environ["TOKENIZER_DIR"], name)
    )


def compute_alignment(a_name, b_name, text):
    """Return both token id lists, the serialized groups, and the links as ``(a_index, b_index, n_shared_bytes)``."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    unprintable = [byte for byte in range(256) if byte not in printable]
    char_to_byte = {chr(byte): byte for byte in printable} | {
        chr(256 + i): byte for i, byte in enumerate(unprintable)
    }

    def piece_to_bytes(piece):
        return (
            bytes([int(piece[3:5], 16)])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    encoded = tokenizer(a_name).encode(f" {text}", add_special_tokens=False)
    model = piece_model(b_name)
    ids = encoded.ids, model.encode(text or "")
    token_bytes = [bytes(map(char_to_byte.get, token)) for token in encoded.tokens], [
        *map(piece_to_bytes, model.id_to_piece(ids[1]))
    ]
    if not text or any(b"".join(side) != f" {text}".encode() for side in token_bytes):
        return [], [], "", []
    byte_to_token = [
        [index for index, token in enumerate(side) for _ in token]
        for side in token_bytes
    ]
    boundaries = sorted(
        set.intersection(
            *[set(accumulate(map(len, side), initial=0)) for side in token_bytes]
        )
    )
    groups = [
        "|".join(
            ",".join(map(str, side_ids[indices[start] : indices[stop - 1] + 1]))
            for side_ids, indices in zip(ids, byte_to_token)
        )
        for start, stop in pairwise(boundaries)
    ]
    return (
        *ids,
        ";".join(groups),
        [
            (*indices, n_bytes)
            for indices, n_bytes in Counter(zip(*byte_to_token)).items()
        ],
    )


def compute_link_scores(alignments, corpus):
    """For each alignment, count the links that are their B id's most frequent pair and sum all links' corpus counts."""

    def get_id_pairs(alignment):
        return [(alignment[0][a], alignment[1][b]) for a, b, _ in alignment[3]]

    counts = Counter(pair for alignment in corpus for pair in get_id_pairs(alignment))
    max_counts = Counter()
    for (_, b_id), n in counts.items():
        max_counts[b_id] = max(max_counts[b_id], n)
    return [
        (
            sum(0 < counts[pair] == max_counts[pair[1]] for pair in pairs),
            sum(counts[pair] for pair in pairs),
        )
        for pairs in map(get_id_pairs, alignments)
    ]


def mine_hard_negatives(rows, is_anchor, n_positives=5, n_negatives=5, percent=80):
    """Mine hard negatives from ``(id, vector, label)`` rows, searching each positive's score window independently."""
    valid_rows = [
        (vec_id, [math.floor(256 * x) for x in vector], label)
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and math.isfinite(x) for x in vector)
    ]
    triplets = []
    for anchor_id, anchor, anchor_label in (
        row for row in valid_rows if is_anchor(row[0])
    ):
        scored = [
            (sum(x * y for x, y in zip(anchor, vector)), vec_id, label)
            for vec_id, vector, label in valid_rows
        ]
        scored.sort(key=lambda row: (-row[0], row[1]))
        for pos_score, positive_id, _ in [
            row for row in scored if row[2] == anchor_label and row[1] != anchor_id
        ][:n_positives]:
            candidates = [
                row
                for row in scored
                if row[2] != anchor_label
                and percent * pos_score <= 100 * row[0] <= 100 * pos_score
            ]
            for rank, (neg_score, negative_id, _) in enumerate(
                candidates[:n_negatives], 1
            ):
                triplets.append(
                    (anchor_id, positive_id, rank, negative_id, pos_score, neg_score)
                )
    return sorted(triplets)
