"""Byte-pair encoding of whole tables with a trie of words: what words share as a prefix is encoded once."""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

# Words, and runs of characters between white space, whose ids are remembered between batches, about, before memory is given back.
KEPT_RUNS = 250_000
# Texts worked on together.
BATCH = 500

# Characters for which lower-casing, composition and classes are the same in every Unicode library.
_PLAIN = re.compile(r"[\t\n\r -~¡-ɏ]*")


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte: itself if it is one, else the next from U+0100."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    spare = iter(range(256, 512))
    return {b: chr(b if b in shown else next(spare)) for b in range(256)}


class TrieEncoder:
    """Encodes and decodes like the tokenizer in a ``tokenizers`` JSON file with lower-cased words and word ends.

    The state of a trie node is the last token of the encoding of its prefix and
    the node where that token begins. A byte-pair encoding is right exactly if
    every pair of neighbouring tokens is, so the last token of a longer prefix is
    the one suffix token that may follow the state it starts from; no merges are
    replayed. A word's tokens are read by following the states back.
    """

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            spec = json.load(file)
        self.library = Tokenizer.from_str(json.dumps(spec | {"truncation": None, "padding": None}))
        model, self.suffix = spec["model"], spec["model"]["end_of_word_suffix"]
        if model["type"] != "BPE" or not self.suffix or model["dropout"] or spec["decoder"] or spec["post_processor"]:
            raise ValueError(f"{path}: not a byte-pair tokenizer with word ends and plain decoding")
        if len({a + b for a, b in model["merges"]}) != len(model["merges"]):
            raise ValueError(f"{path}: two merges make the same token")
        vocab, end = model["vocab"], len(self.suffix)
        self.inner = {t: i for t, i in vocab.items() if not t.endswith(self.suffix)}
        self.final = {t[:-end]: i for t, i in vocab.items() if t.endswith(self.suffix)}
        self.longest = max(map(len, [*self.inner, *self.final]))
        self.rank = {(vocab[a], vocab[b]): n for n, (a, b) in enumerate(model["merges"])}
        self.parts = {vocab[a + b]: (vocab[a], vocab[b], n) for n, (a, b) in enumerate(model["merges"])}
        self.names = {i: t for t, i in vocab.items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}
        self.special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.cut = re.compile("(" + "|".join(map(re.escape, sorted(self.special, key=len, reverse=True))) + ")") if self.special else None
        self.pieces = regex.compile(spec["pre_tokenizer"]["pretokenizers"][0]["pattern"]["Regex"])
        self.letters = byte_letters()
        self.follows: dict[int, bool] = {}
        self.forget()

    def forget(self) -> None:
        """Start with an empty trie. Node 0 is the empty prefix; its state has no token."""
        self.runs: dict[str, bytes] = {}
        self.children: dict[int, int] = {}  # by node * 512 + letter
        self.last, self.begin = [-1], [0]

    def may_follow(self, left: int, right: int) -> bool:
        """Whether encoding the text of both tokens gives just these two.

        Undoes the merges inside the two tokens from the latest to the earliest
        and looks whether the tokens that then met at the seam would have merged
        first. Of equal merges the one further left comes first.
        """
        left_ends = right_ends = len(self.parts)
        while True:
            seam = self.rank.get((left, right))
            if seam is not None and seam < left_ends and seam <= right_ends:
                return False
            _, left_half, left_made = self.parts.get(left, (0, 0, -1))
            right_half, _, right_made = self.parts.get(right, (0, 0, -1))
            if left_made == right_made == -1:
                return True
            if left_made > right_made:
                left, left_ends = left_half, left_made
            else:
                right, right_ends = right_half, right_made

    def _extend(self, path: list[int], prefix: str, tokens: dict[str, int]) -> tuple[int, int]:
        """Last token of ``prefix`` and the node where it begins; ``path``: nodes of all shorter prefixes."""
        size, last, follows = len(prefix), self.last, self.follows
        for start in range(max(0, size - self.longest), size):
            token = tokens.get(prefix[start:])
            if token is not None:
                before = last[path[start]]
                pair = before << 32 | token
                fits = follows.get(pair)
                if fits is None:
                    fits = follows[pair] = before < 0 or self.may_follow(before, token)
                if fits:
                    return token, path[start]
        raise ValueError(f"no token for {prefix[-1]!r}")

    def add_word(self, word: str) -> list[int]:
        """Insert a word, written in byte letters, and return its tokens."""
        node, path, children = 0, [0], self.children
        for size, letter in enumerate(word[:-1], 1):
            edge = node * 512 + ord(letter)
            node = children.get(edge, 0)
            if not node:
                token, begin = self._extend(path, word[:size], self.inner)
                node = children[edge] = len(self.last)
                self.last.append(token)
                self.begin.append(begin)
            path.append(node)
        token, node = self._extend(path, word, self.final)
        tokens = [token]
        while node:
            tokens.append(self.last[node])
            node = self.begin[node]
        return tokens[::-1]

    def _run_ids(self, run: str) -> bytes:
        """Ids of the words of a lower-cased run without white space."""
        ids = []
        for word in self.pieces.findall(run):
            known = self.runs.get(word)
            if known is None:
                tokens = self.add_word(word.encode().decode("latin-1").translate(self.letters))
                known = self.runs[word] = np.array(tokens, dtype=np.int32).tobytes()
            ids.append(known)
        return b"".join(ids)

    def _rare(self, text: str) -> bytes:
        """Ids of a text with special tokens or rare characters; the library normalises and splits it."""
        ids: list[int] = []
        for part in self.cut.split(text) if self.cut else [text]:
            if part in self.special:
                ids.append(self.special[part])
            else:
                for word, _ in self.library.pre_tokenizer.pre_tokenize_str(self.library.normalizer.normalize_str(part)):
                    ids += self.add_word(word)
        return np.array(ids, dtype=np.int32).tobytes()

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        """Token ids of each text; null counts as empty.

        Tokens never span white space, so the ids of each run between white space
        are remembered and texts are put together from them.
        """
        rare = {i for i, t in enumerate(texts) if t and (not _PLAIN.fullmatch(t) or self.cut and self.cut.search(t))}
        runs = [t.lower().split() if t and i not in rare else [] for i, t in enumerate(texts)]
        now = set().union(*runs)
        if len(self.runs) > KEPT_RUNS:
            known = {w: self.runs[w] for w in now & self.runs.keys()}
            self.forget()
            self.runs = known
        for run in sorted(now - self.runs.keys()):
            if run not in self.runs:  # it may have come up as a word of another run
                self.runs[run] = self._run_ids(run)
        known = self.runs.__getitem__
        return [np.frombuffer(self._rare(t) if i in rare else b"".join(map(known, r)), dtype=np.int32) for i, (t, r) in enumerate(zip(texts, runs))]

    def decode(self, ids: np.ndarray) -> str:
        """The tokens' own spelling, special ones included, joined by blanks."""
        names = self.names
        return " ".join([names[i] for i in ids.tolist() if i in names])


@lru_cache(maxsize=2)
def encoder(path: str) -> TrieEncoder:
    return TrieEncoder(path)


def encode_texts(docs: DataFrame, tokenizer_file: str, keys: list[str], decode: bool = False) -> DataFrame:
    """The columns ``keys`` of ``docs`` with ``ids``, the token ids of each whole text.

    With ``decode``, also ``decoded``: the text that the ids stand for, as the
    tokenizer spells it. ``tokenizer_file`` is a path that every executor can open.
    A null or blank text has no ids.
    """

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bpe = encoder(tokenizer_file)
        for batch in batches:
            for at in range(0, len(batch), BATCH):
                part = batch.slice(at, BATCH)
                ids = bpe.encode(part[-1].to_pylist())
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids)))
                texts = [pa.array([bpe.decode(i) for i in ids], pa.string())] if decode else []
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists, *texts], [*keys, "ids", "decoded"][: len(keys) + 1 + decode])

    rows = docs.select(*keys, "text")
    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1]] + ["ids array<int>"] + ["decoded string"] * decode
    return rows.mapInArrow(encoded, ", ".join(fields))
