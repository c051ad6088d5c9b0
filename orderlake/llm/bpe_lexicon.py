"""Exact byte-pair encoding and decoding with a compiled lexicon of frequent words.

Frequent words are compiled into a minimal acyclic transducer: words share their
prefixes and their suffixes, and the outputs on the arcs of a path add up to the
word's number, which selects its token ids.  The transducer is a handful of flat
arrays that every worker memory-maps.  Words outside the lexicon go through the
tokenizer's own merges, so the ids are always those of the tokenizers library.

Covers tokenizers that lower-case, fold white space and mark word ends, with no
decoder: the decoded text is the tokens joined by spaces.
"""

from __future__ import annotations

import ctypes
import hashlib
import mmap
import os
import re
import tempfile
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.llm.storage import stored, text_groups
from orderlake.sources.tables import read_table

#: Latin letters and digits as they are after lower-casing.
_LETTER = "a-z\xaa\xb5\xba\xdf-\xf6\xf8-ʯ"
_DIGIT = "0-9\xb2\xb3\xb9\xbc-\xbe"
#: The tokenizer's split pattern, for text made of the characters below only.
_LATIN_WORDS = re.compile(
    rf"'s|'t|'re|'ve|'m|'ll|'d|[{_LETTER}]+|[{_DIGIT}]|[^\s{_LETTER}{_DIGIT}]+")
#: Characters that Unicode normalisation, lower-casing and splitting may treat specially.
_BEYOND_LATIN = re.compile("[^\t\n\r\x20-\x7e\xa1-\xac\xae-įı-ʯ]")


class WordTransducer:
    """Minimal acyclic automaton from words (as bytes) to lists of token ids."""

    def __init__(self, buffer):
        sizes = np.frombuffer(buffer, np.uint32, 5)
        at, parts = 20, []
        for n in sizes:
            parts.append(np.frombuffer(buffer, np.uint32, int(n), at))
            at += 4 * int(n)
        # arc key = state * 256 + byte, ascending; final[state] is 1 where a word may end
        self.arc_keys, self.arcs, self.final, self.starts, self.ids = parts
        self.arcs = self.arcs.reshape(-1, 2)

    @staticmethod
    def build(entries: dict[bytes, list[int]]) -> bytes:
        """Compile the words in sorted order, merging equal suffixes as they are completed."""
        words = sorted(w for w in entries if w)
        register: dict[tuple, int] = {}
        states: list[tuple] = []  # (final, ((byte, target), ...))
        counts: list[int] = []  # words that can be completed from a state

        def settle(node) -> int:
            key = (node[0], tuple(node[1]))
            if key not in register:
                register[key] = len(states)
                states.append(key)
                counts.append(node[0] + sum(counts[t] for _, t in node[1]))
            return register[key]

        path = [[0, []]]  # open nodes of the latest word, from the root
        previous = b""
        for word in [*words, b""]:
            shared = len(os.path.commonprefix([previous, word]))
            while len(path) > shared + 1:
                node = path.pop()
                path[-1][1].append((previous[len(path) - 1], settle(node)))
            path += [[0, []] for _ in word[shared:]]
            if word:
                path[-1][0] = 1
            previous = word
        root = settle(path[0])

        order = [root] + [s for s in range(len(states)) if s != root]
        number = {s: i for i, s in enumerate(order)}
        keys, arcs = [], []
        for s in order:
            before = states[s][0]
            for byte, target in states[s][1]:
                keys.append(number[s] * 256 + byte)
                arcs.append((number[target], before))
                before += counts[target]
        ids = [entries[w] for w in words]
        parts = [keys, np.array(arcs, np.uint32).reshape(-1), [states[s][0] for s in order],
                 np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
        parts = [np.asarray(p, np.uint32) for p in parts]
        return b"".join(p.tobytes() for p in [np.array([len(p) for p in parts], np.uint32), *parts])

    def numbers(self, words: list[bytes]) -> np.ndarray:
        """The number of each word, -1 where the lexicon lacks it; all words walk together."""
        found = np.full(len(words), -1, np.int64)
        if not words or not len(self.arc_keys):
            return found
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        text = np.frombuffer(b"".join(words), np.uint8)
        first = np.cumsum(lengths) - lengths
        alive = np.flatnonzero(lengths)
        state, total = np.zeros(len(words), np.int64), np.zeros(len(words), np.int64)
        step = 0
        while len(alive):
            key = state[alive] * 256 + text[first[alive] + step]
            arc = np.minimum(np.searchsorted(self.arc_keys, key), len(self.arc_keys) - 1)
            hit = self.arc_keys[arc] == key
            alive, arc = alive[hit], arc[hit]
            state[alive] = self.arcs[arc, 0]
            total[alive] += self.arcs[arc, 1]
            step += 1
            ended = lengths[alive] == step
            done = alive[ended]
            done = done[self.final[state[done]] == 1]
            found[done] = total[done]
            alive = alive[~ended]
        return found


class LexiconEncoder:
    """Encodes texts to little-endian 32-bit ids and to decoded text."""

    #: Words remembered per worker before the memory is emptied; bounds it to about 100 MB.
    REMEMBERED = 300_000

    def __init__(self, tokenizer_path: str, lexicon: bytes | None = None):
        from tokenizers import Tokenizer

        lexicon = WordTransducer.build({}) if lexicon is None else lexicon

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_file(tokenizer_path)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        with tempfile.TemporaryFile() as file:  # the mapping outlives the file's name and handle
            file.write(lexicon)
            file.flush()
            self.lexicon = WordTransducer(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))
        size = self.tokenizer.get_vocab_size()
        self.tokens = [self.tokenizer.id_to_token(i) or "" for i in range(size)]
        self.ends_word = np.array([t.endswith("</w>") for t in self.tokens])
        added = self.tokenizer.get_added_tokens_decoder()
        self.special = {t.content: np.uint32(i).tobytes() for i, t in added.items()}
        self.special_pattern = re.compile("|".join(
            re.escape(t) for t in sorted(self.special, key=len, reverse=True)) or r"(?!)")
        self.known: dict[str, bytes] = {}

    def words(self, text: str) -> list[str]:
        """The tokenizer's words of a text without special tokens."""
        if _BEYOND_LATIN.search(text) is None:
            return _LATIN_WORDS.findall(text.lower())
        folded = self.tokenizer.normalizer.normalize_str(text)
        return [folded[a:b] for _, (a, b) in self.tokenizer.pre_tokenizer.pre_tokenize_str(folded)]

    def _learn(self, words: list[str]) -> None:
        """Remember the ids of words not met lately: from the lexicon, else by merging."""
        numbers = self.lexicon.numbers([w.encode() for w in words])
        starts, ids = self.lexicon.starts, self.lexicon.ids
        unseen = []
        for word, n in zip(words, numbers.tolist()):
            if n >= 0:
                self.known[word] = ids[starts[n]:starts[n + 1]].tobytes()
            else:
                unseen.append(word)
        merged = np.array(self._merge(" ".join(unseen)), np.uint32)
        ends = np.flatnonzero(self.ends_word[merged]) + 1
        if len(ends) != len(unseen):  # some word is split anew when it stands alone
            for word in unseen:
                self.known[word] = np.array(self._merge(word), np.uint32).tobytes()
            return
        data, begin = merged.tobytes(), 0
        for word, end in zip(unseen, ends.tolist()):
            self.known[word] = data[4 * begin:4 * end]
            begin = end

    def _merge(self, text: str) -> list[int]:
        return self.tokenizer.encode(text, add_special_tokens=False).ids

    def encode(self, texts: list[str]) -> list[bytes]:
        """Token ids of each text as little-endian unsigned 32-bit integers."""
        parts: list[list] = []  # of each text: word lists, and the ids of special tokens
        for text in texts:
            own, at = [], 0
            for match in self.special_pattern.finditer(text) if "<|" in text else ():
                own += [self.words(text[at:match.start()]), self.special[match[0]]]
                at = match.end()
            parts.append([*own, self.words(text[at:])])
        words = [x for own in parts for x in own if isinstance(x, list)]
        new: set[str] = set()
        for own in words:  # a set for each text is much faster than one large set of all words
            new.update(set(own).difference(self.known))
        if len(self.known) + len(new) > self.REMEMBERED:
            self.known.clear()
            new = set().union(*words)
        if new:
            self._learn(list(new))
        ids = self.known.__getitem__
        return [b"".join(x if isinstance(x, bytes) else b"".join(map(ids, x)) for x in own)
                for own in parts]

    def decode(self, ids: bytes) -> str:
        """The text of ids, special tokens included."""
        return " ".join(map(self.tokens.__getitem__, np.frombuffer(ids, np.uint32).tolist()))


def compile_lexicon(docs: DataFrame, tokenizer_path: str, size: int = 50_000, longest: int = 40) -> bytes:
    """Compile the most frequent words of ``docs``, of at most ``longest`` letters.

    All texts count.  Words are graded by their count in steps of a twelfth, and the upper grades that hold at
    most ``size`` words together are taken, so nothing else reaches the driver however many words
    there are.  The choice of words affects speed only, never ids."""
    words = F.regexp_extract_all(F.lower("text"), F.lit(r"\p{L}+"), F.lit(0))
    counts = stored(docs.select(F.explode(words).alias("word")).where(F.char_length("word") <= longest).groupBy("word")
                    .agg(F.count(F.lit(1)).alias("n")).withColumn("grade", F.floor(F.log2("n") * 9)), "word-counts")
    least, taken = float("inf"), 0
    for grade, n in sorted(map(tuple, counts.groupBy("grade").count().collect()), reverse=True):  # some hundred grades
        taken += n
        if taken > size:
            break
        least = grade
    top = counts.where(F.col("grade") >= least)
    merge = LexiconEncoder(tokenizer_path).tokenizer.encode
    return WordTransducer.build({row.word.encode(): merge(row.word, add_special_tokens=False).ids for row in top.collect()})


_encoders: dict[str, LexiconEncoder] = {}


def worker_encoder(tokenizer_path: str, lexicon: bytes | None = None) -> LexiconEncoder:
    """This worker's encoder for a lexicon, with the words it remembers from earlier tasks."""
    key = hashlib.md5(lexicon or b"").hexdigest() + tokenizer_path
    if key not in _encoders:
        _encoders.clear()
        _encoders[key] = LexiconEncoder(tokenizer_path, lexicon)
    return _encoders[key]


def forget_encoders() -> None:
    """Drop this worker's encoders and, where the C library can, give their memory back to the system."""
    _encoders.clear()
    if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        trim(0)


def encode_texts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Token ids and decoded text of every document: doc_id, ids (binary, little-endian
    unsigned 32-bit), decoded.  Null text counts as empty and has no ids."""
    lexicon = docs.sparkSession.sparkContext.broadcast(compile_lexicon(docs, tokenizer_path))

    def encode(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = worker_encoder(tokenizer_path, lexicon.value)
        for batch in batches:
            for rows in text_groups(batch):
                ids = encoder.encode(rows["text"].fillna("").tolist())
                yield pd.DataFrame({"doc_id": rows["doc_id"], "ids": ids,
                                    "decoded": [encoder.decode(x) for x in ids]})

    return docs.select("doc_id", "text").mapInPandas(encode, "doc_id long, ids binary, decoded string")


def default_tokenizer() -> str:
    """The word tokenizer in the folder named by TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def encode_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of the token ids and of the decoded text of every document."""
    encoded = encode_texts(read_table(spark, folder, "documents"), default_tokenizer())
    return encoded.select(
        "doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
