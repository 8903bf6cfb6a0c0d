"""Encode texts to token ids of a byte-level BPE vocabulary, and decode them again.

Most of a text is made of few words. Their encodings are compiled once into a lexicon: a minimal
acyclic automaton over bytes in which common endings are shared, and whose arcs carry numbers that
add up to a word's place in the table of ids. Tasks map the file into memory and look whole sets of
words up together. Words outside the lexicon are merged by the vocabulary's own rules, so the ids
are those of the vocabulary's tokenizer for every text; the lexicon only saves work.
"""

from __future__ import annotations

import json
import os
import re
import uuid
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from tokenizers import Tokenizer

from tessera.llm.hashing import byte_values, hash_words, text_slices, word_sign_classes
from tessera.llm.tables import table, texts
from tessera.session import shared_dir

VOCABULARY = "byte_bpe_50k.json"
LEXICON_WORDS = 1 << 15
# Encodings of words met so far that one task keeps; beyond it the memory starts anew.
REMEMBERED_WORDS = 400_000

# The vocabulary's word pattern, and the characters for which Python's classes agree with it.
# Texts with others (rare scripts, letter-like numbers) go through the tokenizer library whole.
_PIECES = re.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?[^\W\d_]+| ?\d+| ?(?:[^\s\w]|_)+|\s+(?!\S)|\s+")
_UNUSUAL = re.compile("[^\t\n\r -~¡-©«-±´-¸»¿-ɏЀ-ҁҊ-ԯ‐-‧一-龥가-힣]")


def vocabulary_path(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default that named by TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY)


def _byte_letters() -> dict[str, int]:
    """Byte-level vocabularies write bytes as letters: printable ones as themselves, the others as
    the characters from 256 on."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(rest)}


class Vocabulary:
    """Encoding and decoding by the rules of one vocabulary file."""

    def __init__(self, content: str):
        self.library = Tokenizer.from_str(content)
        self.library.no_truncation()
        self.library.no_padding()
        read = json.loads(content)
        letters = _byte_letters()
        self.added = {t["content"]: t["id"] for t in read["added_tokens"]}
        ranks = {bytes(letters[c] for c in token): i for token, i in read["model"]["vocab"].items() if token not in self.added}
        size = max([*ranks.values(), *self.added.values()]) + 1
        self.tokens = [b""] * size
        for token, i in ranks.items():
            self.tokens[i] = token
        for token, i in self.added.items():
            self.tokens[i] = token.encode()
        # ids of merged tokens are in the order of the merges, which is what the merger needs
        self.merger = tiktoken.Encoding("vocabulary", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    def merge(self, word: str) -> np.ndarray:
        """Ids of one word that the word pattern yields."""
        return np.array(self.merger.encode_ordinary(word), np.uint32)

    def decode(self, ids: Iterable[int]) -> str:
        return b"".join(map(self.tokens.__getitem__, ids)).decode("utf-8", "replace")


class Lexicon:
    """Words with their ids in one flat array: a header, the automaton's arcs, and the ids.

    An arc is found by ``state * 256 + byte``. Its number counts the words that come before those
    behind it; the numbers on a word's path add up to the word's own place.
    """

    def __init__(self, flat: np.ndarray):
        arcs, words, root = (int(x) for x in flat[:3])
        cuts = np.cumsum([4, 2 * arcs, arcs, arcs, arcs, words + 1])
        self.root = root
        self.keys = flat[cuts[0]:cuts[1]].view(np.uint64)
        self.targets, self.numbers, self.final = (flat[a:b] for a, b in zip(cuts[1:4], cuts[2:5]))
        self.edges, self.ids = flat[cuts[4]:cuts[5]], flat[cuts[5]:]

    @staticmethod
    def compile(words: dict[bytes, np.ndarray]) -> np.ndarray:
        """Build the minimal automaton from sorted words: a finished branch that equals an earlier
        one is replaced by it."""
        listed = sorted(w for w in words if w)
        known: dict[tuple, int] = {}
        arcs_of: list[tuple] = []  # state: its arcs (byte, target, target ends a word)
        below: list[int] = []  # words that continue from a state

        def finish(arcs: list[tuple[int, int, bool]]) -> int:
            key = tuple(arcs)
            if key not in known:
                known[key] = len(arcs_of)
                arcs_of.append(key)
                below.append(sum(below[t] + end for _, t, end in key))
            return known[key]

        path: list[tuple[int, bool, list]] = [(0, False, [])]  # byte, ends a word, finished arcs
        last = b""
        for word in [*listed, b""]:
            shared = len(os.path.commonprefix([last, word]))
            while len(path) > shared + 1:
                byte, end, arcs = path.pop()
                path[-1][2].append((byte, finish(arcs), end))
            path += [(b, i == len(word) - 1, []) for i, b in enumerate(word) if i >= shared]
            last = word
        root = finish(path[0][2])
        rows = []
        for state, arcs in enumerate(arcs_of):
            before = 0
            for byte, target, end in arcs:
                rows.append((state * 256 + byte, target, before, end))
                before += below[target] + end
        keys, targets, numbers, final = (np.array(x) for x in zip(*rows)) if rows else (np.zeros(0),) * 4
        ids = [words[w] for w in listed]
        edges = np.cumsum([0, *map(len, ids)])
        return np.concatenate([np.array([len(keys), len(listed), root, 0]), keys.astype(np.uint64).view(np.uint32), targets,
                               numbers, final, edges, *ids]).astype(np.uint32)

    def find(self, words: list[bytes]) -> np.ndarray:
        """Place of each word, -1 for words that aren't here; all words take each step together."""
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        data = np.frombuffer(b"".join(words), np.uint8)
        place = np.full(len(words), -1, np.int64)
        alive = np.flatnonzero(lengths > 0)
        state, total = np.full(len(alive), self.root, np.uint64), np.zeros(len(alive), np.int64)
        step = 0
        while len(alive) and len(self.keys):
            wanted = state * np.uint64(256) + data[starts[alive] + step]
            at = np.minimum(np.searchsorted(self.keys, wanted), len(self.keys) - 1)
            on = self.keys[at] == wanted
            alive, at, total = alive[on], at[on], total[on] + self.numbers[at[on]]
            state, step = self.targets[at].astype(np.uint64), step + 1
            ended = lengths[alive] == step
            whole = ended & (self.final[at] == 1)
            place[alive[whole]] = total[whole]
            # a word that ends at the target comes before all that go on from it
            total = total + self.final[at]
            alive, state, total = alive[~ended], state[~ended], total[~ended]
        return place


def frequent_words(docs: DataFrame, most: int) -> DataFrame:
    """``word, count`` of the commonest words over all texts. A task reports the words that make up
    at least 1 / (4 * most) of its own, which leaves out none that is as common overall."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: Counter[bytes] = Counter()
        for batch in batches:
            for _, data, offsets in text_slices(batch):
                words = hash_words(data, offsets, word_sign_classes(), byte_values(fold_case=False))
                _, first, counts = np.unique(words.hashes, return_index=True, return_counts=True)
                often = counts * 4 * most >= len(words.hashes)
                often &= (counts > 1) & (words.lengths[first] <= 64)
                for i, n in zip(first[often], counts[often]):
                    at = int(words.starts[i])
                    found[data[at:at + int(words.lengths[i])].tobytes()] += int(n)
                if len(found) > 8 * most:
                    found = Counter(dict(found.most_common(4 * most)))
        best = found.most_common(4 * most)
        yield pa.record_batch({"word": pa.array([w.decode("utf-8", "replace") for w, _ in best], pa.string()),
                               "count": pa.array([n for _, n in best], pa.int64())})

    return (docs.select("text").mapInArrow(count, "word string, count bigint").groupBy("word").agg(F.sum("count").alias("count"))
            .orderBy(F.desc("count"), "word").limit(most))


def publish_lexicon(spark: SparkSession, vocabulary: Vocabulary, words: Iterable[str]) -> str:
    """Compile the lexicon of ``words``, alone and after a space, and hand its file to all
    executors. Its size is bounded by the number of words. Returns the file's name there."""
    pieces = {p for w in words for p in _PIECES.findall(w) + _PIECES.findall(" " + w)}
    flat = Lexicon.compile({p.encode(): vocabulary.merge(p) for p in pieces})
    name = f"lexicon-{uuid.uuid4().hex}.bin"
    path = spark._jvm.org.apache.hadoop.fs.Path(f"{shared_dir(spark).rstrip('/')}/{name}")
    out = path.getFileSystem(spark._jsc.hadoopConfiguration()).create(path)
    out.write(bytearray(flat.astype("<u4").tobytes()))
    out.close()
    spark.sparkContext.addFile(path.toString())
    return name


class Encoder:
    """Encodes texts in one task, with the lexicon and the words met before."""

    def __init__(self, vocabulary: Vocabulary, lexicon: Lexicon | None = None):
        self.vocabulary, self.lexicon = vocabulary, lexicon
        self.known: dict[str, bytes] = {}

    def _learn(self, words: list[str]) -> None:
        if len(self.known) + len(words) > REMEMBERED_WORDS:
            self.known.clear()
        places = self.lexicon.find([w.encode() for w in words]) if self.lexicon and words else np.full(len(words), -1)
        merge = self.vocabulary.merge
        for word, at in zip(words, places.tolist()):
            ids = merge(word) if at < 0 else self.lexicon.ids[self.lexicon.edges[at]:self.lexicon.edges[at + 1]]
            self.known[word] = ids.tobytes()

    def encode(self, text: str) -> np.ndarray:
        """Ids of the text as unsigned 32-bit integers."""
        if _UNUSUAL.search(text) or any(t in text for t in self.vocabulary.added):
            return np.array(self.vocabulary.library.encode(text, add_special_tokens=False).ids, np.uint32)
        pieces = _PIECES.findall(text)
        try:
            return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)
        except KeyError:
            fresh = set(pieces)
            if len(self.known) + len(fresh) > REMEMBERED_WORDS:
                self.known.clear()
            self._learn([w for w in fresh if w not in self.known])
            return np.frombuffer(b"".join(map(self.known.__getitem__, pieces)), np.uint32)


def encoder_factory(docs: DataFrame, vocabulary_file: str | None = None, lexicon_words: int = LEXICON_WORDS):
    """A function that builds the encoder inside a task. The vocabulary's text is sent once to every
    executor; its size doesn't depend on the data."""
    spark = docs.sparkSession
    with open(vocabulary_file or vocabulary_path(), encoding="utf-8") as file:
        content = file.read()
    words = [r["word"] for r in frequent_words(docs, lexicon_words).collect()]
    name = publish_lexicon(spark, Vocabulary(content), words)
    sent = spark.sparkContext.broadcast(content)

    def build() -> Encoder:
        return Encoder(Vocabulary(sent.value), Lexicon(np.memmap(SparkFiles.get(name), "<u4", "r")))

    return build


def _lists(ids: list[np.ndarray]) -> pa.Array:
    edges = np.cumsum([0, *map(len, ids)])
    flat = np.concatenate(ids).astype(np.int32) if ids else np.zeros(0, np.int32)
    return pa.ListArray.from_arrays(edges.astype(np.int32), flat)


def encode_and_decode(docs: DataFrame, vocabulary_file: str | None = None) -> DataFrame:
    """``doc_id, ids, decoded`` for every row of ``docs`` (``doc_id, text``): the text's token ids,
    without added special tokens, and the text that these ids give back. A null text is empty and
    has no ids. A special token's name inside a text becomes that token."""
    rows = texts(docs)
    build = encoder_factory(rows, vocabulary_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build()
        for batch in batches:
            for part, _, _ in text_slices(batch):
                ids = [encoder.encode(t) for t in part.column("text").to_pylist()]
                decoded = [encoder.vocabulary.decode(i.tolist()) for i in ids]
                yield pa.record_batch({"doc_id": part.column("doc_id"), "ids": _lists(ids), "decoded": pa.array(decoded, pa.string())})

    return rows.mapInArrow(work, "doc_id bigint, ids array<int>, decoded string")


def encode_texts(docs: DataFrame, vocabulary_file: str | None = None, keep: list[str] | None = None,
                 lexicon_from: DataFrame | None = None) -> DataFrame:
    """The columns ``keep`` of ``docs`` and ``ids``, in the order of the rows.

    The frequent words come from ``lexicon_from`` (default: ``docs``). Where ``docs`` is costly to compute, name a
    table of the same texts that isn't: the words are counted before anything is encoded."""
    keep = keep or ["doc_id"]
    rows = docs.select(F.coalesce("text", F.lit("")).alias("text"), F.struct(*keep).alias("row"))
    build = encoder_factory(rows if lexicon_from is None else texts(lexicon_from), vocabulary_file)

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = build()
        for batch in batches:
            for part, _, _ in text_slices(batch):
                yield pa.record_batch({"row": part.column("row"), "ids": _lists([encoder.encode(t) for t in part.column("text").to_pylist()])})

    return rows.mapInArrow(work, rows.select("row").schema.add("ids", T.ArrayType(T.IntegerType()))).select("row.*", "ids")


def document_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number of tokens of every document, with digests of its ids and of the decoded text."""
    done = encode_and_decode(table(spark, data_dir, "documents"))
    listed = F.array_join(F.col("ids").cast("array<string>"), ",")
    return done.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                       F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))
